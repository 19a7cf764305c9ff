-- uses: cleansed_sales
WITH months AS (
    SELECT category_name, CAST(date_trunc('month', sales_date) AS DATE) AS month_start,
           CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend
    FROM cleansed_sales
    WHERE sales_date IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, m.total_spend AS previous_month_spend, y.total_spend AS previous_year_spend,
       CASE WHEN y.total_spend > 0 THEN CAST(now.total_spend - y.total_spend AS DOUBLE) / y.total_spend END AS yearly_growth,
       CAST(sum(now.total_spend) OVER (PARTITION BY now.category_name, year(now.month_start) ORDER BY now.month_start)
            AS DECIMAL(20, 2)) AS year_to_date_spend
FROM months AS now
LEFT JOIN months AS m
    ON m.category_name IS NOT DISTINCT FROM now.category_name AND m.month_start + INTERVAL 1 MONTH = now.month_start
LEFT JOIN months AS y
    ON y.category_name IS NOT DISTINCT FROM now.category_name AND y.month_start + INTERVAL 1 YEAR = now.month_start
