-- Two texts are one edit apart when they agree again after the first place in which they differ.
WITH labels AS (
    SELECT column_name, value, count(*) AS row_count, replace(lower(value), ' ', '') AS folded
    FROM (UNPIVOT (SELECT category_name, county, city, vendor_name, description FROM staging_sales)
          ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY column_name, value
), pairs AS (
    SELECT a.column_name, a.value AS value_a, b.value AS value_b, CAST(a.folded <> b.folded AS INTEGER) AS distance,
           a.row_count AS rows_a, b.row_count AS rows_b, a.folded AS x, b.folded AS y,
           list_position(list_transform(list_zip(string_split(x, ''), string_split(y, '')),
                                        lambda pair: pair[1] IS DISTINCT FROM pair[2]), true) AS place
    FROM labels AS a JOIN labels AS b ON a.column_name = b.column_name AND a.value < b.value
    WHERE a.folded <> '' AND b.folded <> '' AND abs(length(a.folded) - length(b.folded)) <= 1
)
SELECT column_name, value_a, value_b, distance, rows_a, rows_b
FROM pairs
WHERE x = y OR x[place + 1:] = y[place + 1:] OR x[place:] = y[place + 1:] OR x[place + 1:] = y[place:]
