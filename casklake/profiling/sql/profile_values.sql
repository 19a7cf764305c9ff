WITH cells AS (
    SELECT 'staging_sales' AS table_name, 'category_name' AS column_name, category_name AS value FROM staging_sales
    UNION ALL SELECT 'staging_sales', 'county', county FROM staging_sales
    UNION ALL SELECT 'staging_sales', 'city', city FROM staging_sales
    UNION ALL SELECT 'staging_holidays', 'holiday', holiday FROM staging_holidays
    UNION ALL SELECT 'staging_weather', 'county', county FROM staging_weather
    UNION ALL SELECT 'staging_weather', 'state', state FROM staging_weather
)
SELECT table_name, column_name, value,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY value NULLS LAST) AS position,
       count(*) AS row_count
FROM cells
GROUP BY table_name, column_name, value
