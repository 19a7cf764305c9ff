-- uses: sales_with_temperature
SELECT county, category_name, count(*) AS month_count,
       CASE WHEN count(DISTINCT temperature) > 1 THEN regr_slope(spend, temperature) END AS slope,
       CASE WHEN count(DISTINCT temperature) > 1 AND count(DISTINCT spend) > 1 THEN corr(spend, temperature) END AS correlation
FROM (
    SELECT county, category_name, year, month, temperature, coalesce(sum(sales_usd), 0) AS spend
    FROM sales_with_temperature
    WHERE category_name IS NOT NULL
    GROUP BY ALL
)
GROUP BY county, category_name
HAVING count(*) >= 3
