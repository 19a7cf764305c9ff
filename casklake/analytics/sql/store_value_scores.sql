WITH stores AS (
    SELECT store_number, CAST(max(max(sales_date)) OVER () - max(sales_date) AS INTEGER) AS recency_days,
           count(DISTINCT sales_date) AS order_days, CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend
    FROM staging_sales
    WHERE store_number IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY store_number
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM stores
