-- The non-blank raw sales lines, each with its list of unquoted fields; an empty field is null.
SELECT file_name, line,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
       ) AS fields
FROM sales_csv
WHERE regexp_matches(line, '[^\x00-\x20]')
