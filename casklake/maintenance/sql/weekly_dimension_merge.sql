-- uses: starting_dimension_sizes, time_lines = all_sales, time_holidays = cleansed_holidays, dimension_sizes
SELECT table_name, old.row_count AS rows_before, new.row_count - old.row_count AS rows_added,
       new.row_count AS rows_after, new.key_count - old.key_count AS new_keys
FROM starting_dimension_sizes AS old JOIN dimension_sizes AS new USING (table_name)
