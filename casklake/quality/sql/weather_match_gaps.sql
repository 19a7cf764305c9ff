-- uses: cleansed_sales
WITH sold AS (
    SELECT county, CAST(year(sales_date) AS INTEGER) AS year, CAST(month(sales_date) AS INTEGER) AS month,
           count(*) AS line_count, CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend
    FROM cleansed_sales
    GROUP BY ALL
)
SELECT county, year, month,
       CASE WHEN year IS NULL THEN 'no_date'
            WHEN county IS NULL THEN 'no_county'
            WHEN NOT EXISTS (FROM staging_weather AS w WHERE w.county = s.county) THEN 'unknown_county'
            WHEN NOT EXISTS (FROM staging_weather AS w WHERE w.county = s.county AND w.year = s.year AND w.month = s.month)
                THEN 'missing_month'
            ELSE 'no_reading' END AS reason,
       line_count, total_spend
FROM sold AS s
ANTI JOIN (FROM staging_weather WHERE isfinite(average_temperature)) USING (county, year, month)
