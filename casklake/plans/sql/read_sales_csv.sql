-- uses: typed_lines
SELECT * EXCLUDE (file_name, line, fields) FROM typed_lines
