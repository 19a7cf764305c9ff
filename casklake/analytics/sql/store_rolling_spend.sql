WITH days AS (
    SELECT store_number, sales_date, CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS day_spend
    FROM staging_sales
    WHERE store_number IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(sum(day_spend) OVER recent AS DECIMAL(20, 2)) AS spend_28_days,
       CAST(count(*) OVER recent AS INTEGER) AS active_days_28,
       CAST(sum(day_spend) OVER (PARTITION BY store_number ORDER BY sales_date) AS DECIMAL(20, 2)) AS spend_to_date
FROM days
WINDOW recent AS (PARTITION BY store_number ORDER BY sales_date RANGE INTERVAL 27 DAYS PRECEDING)
