WITH cells AS (
    SELECT 'staging_sales' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM staging_sales)
    UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'staging_weather', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM staging_weather)
    UNPIVOT (text FOR column_name IN (COLUMNS(*)))
), layout AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('staging_sales', 'staging_weather') AND data_type NOT IN ('VARCHAR', 'DATE')
)
SELECT table_name, column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std_dev,
       min(value) AS minimum, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM layout
LEFT JOIN (SELECT *, TRY_CAST(text AS DOUBLE) AS value FROM cells WHERE isfinite(value)) USING (table_name, column_name)
GROUP BY ALL
