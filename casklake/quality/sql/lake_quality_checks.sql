-- uses: lake_sizes, fact_sales
SELECT table_name, 'not_empty' AS check_name, row_count AS observed, row_count > 0 AS passed FROM lake_sizes
UNION ALL
SELECT 'liquor_sales', 'invoice_not_null', count(*), count(*) = 0 FROM fact_sales WHERE invoice_number IS NULL
