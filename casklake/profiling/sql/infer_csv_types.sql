-- uses: csv_fields
WITH cells AS (
    SELECT position, fields[position] AS text FROM (SELECT fields, unnest(range(1, 25)) AS position FROM csv_fields)
), layout AS (
    SELECT CAST(ordinal_position AS INTEGER) AS position, column_name FROM information_schema.columns
    WHERE table_name = 'staging_sales'
)
SELECT layout.position, column_name, count(cells.position) - count(text) AS missing_count,
       count(*) FILTER (regexp_full_match(text, '-?[0-9]+')) AS whole_count,
       count(*) FILTER (regexp_full_match(text, '-?[0-9]+\.[0-9]+')) AS fraction_count,
       count(text) - whole_count - fraction_count AS text_count,
       CASE WHEN text_count > 0 OR count(text) = 0 THEN 'string' WHEN fraction_count > 0 THEN 'double'
            ELSE 'integer' END AS inferred_type
FROM layout LEFT JOIN cells ON layout.position = cells.position
GROUP BY layout.position, column_name
