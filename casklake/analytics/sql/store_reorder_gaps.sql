WITH orders AS (
    SELECT store_number, item_number, sales_date,
           sales_date - lag(sales_date) OVER (PARTITION BY store_number, item_number ORDER BY sales_date) AS gap
    FROM staging_sales
    WHERE COLUMNS(['store_number', 'item_number', 'sales_date']) IS NOT NULL AND bottles_sold > 0
    GROUP BY store_number, item_number, sales_date
)
SELECT store_number, item_number, count(*) AS order_days, max(sales_date) AS last_order, median(gap) AS median_gap,
       CAST(max(gap) AS INTEGER) AS longest_gap, CAST(max(today) - last_order AS INTEGER) AS days_since_last,
       days_since_last > longest_gap AS overdue
FROM (SELECT *, (SELECT max(sales_date) FROM staging_sales) AS today FROM orders)
GROUP BY store_number, item_number
HAVING count(*) >= 3
