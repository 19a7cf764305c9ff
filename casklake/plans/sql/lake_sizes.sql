-- uses: time_lines = cleansed_sales, time_holidays = cleansed_holidays, dimension_sizes, fact_sales
SELECT table_name, row_count FROM dimension_sizes
UNION ALL SELECT 'liquor_sales', count(*) FROM fact_sales
