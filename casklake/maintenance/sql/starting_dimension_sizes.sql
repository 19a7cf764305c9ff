-- uses: time_lines = cleansed_sales, time_holidays = cleansed_holidays, dimension_sizes
SELECT * FROM dimension_sizes
