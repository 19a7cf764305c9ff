-- uses: typed_lines
SELECT fields[2] AS date_text, sales_date, count(*) AS row_count FROM typed_lines GROUP BY ALL
