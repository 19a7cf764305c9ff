WITH cells AS (
    SELECT 'staging_sales' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM staging_sales)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'staging_holidays', * FROM staging_holidays UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'staging_weather', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM staging_weather)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), layout AS (
    SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
           replace(replace(lower(data_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
           CAST(count(*) OVER (PARTITION BY table_name) AS INTEGER) AS column_count
    FROM information_schema.columns
    WHERE table_name IN ('staging_sales', 'staging_holidays', 'staging_weather')
)
SELECT table_name, column_name, position, data_type, count(cells.table_name) AS row_count, column_count,
       count(value) FILTER (data_type <> 'double' OR value NOT LIKE '%nan') AS non_null_count
FROM layout LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
