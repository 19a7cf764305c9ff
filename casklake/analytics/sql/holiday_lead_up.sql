-- uses: cleansed_holidays
WITH span AS (
    SELECT CAST(unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY)) AS DATE) AS sales_date
    FROM staging_sales
), days AS (
    SELECT sales_date, coalesce(sum(sales_usd), 0) AS spend,
           avg(CAST(coalesce(sum(sales_usd), 0) AS DOUBLE)) OVER (PARTITION BY dayofweek(sales_date)) AS usual
    FROM span LEFT JOIN staging_sales USING (sales_date)
    GROUP BY sales_date
), around AS (
    SELECT *, CAST(unnest(range(-7, 8)) AS INTEGER) AS day_offset
    FROM (SELECT DISTINCT date, replace(holiday_name, '’', '''') AS holiday_name FROM cleansed_holidays)
    WHERE holiday_name IS NOT NULL
)
SELECT holiday_name, day_offset, count(*) AS day_count, CAST(sum(spend) AS DECIMAL(20, 2)) AS total_spend,
       CASE WHEN sum(usual) > 0 THEN sum(spend) / sum(usual) END AS lift
FROM around JOIN days ON sales_date = date + day_offset
GROUP BY holiday_name, day_offset
