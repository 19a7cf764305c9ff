-- uses: time_lines = cleanse_sales, time_holidays = cleanse_holidays, dimension_sizes, fact_of_files
SELECT 'liquor_sales' AS table_name, count(*) AS row_count, count(*) - count(invoice_number) AS null_invoices,
       count(climate_temp) AS rows_with_temperature, CAST(sum(sales_usd) AS DECIMAL(20, 2)) AS total_spend,
       count(*) > 0 AND count(*) = count(invoice_number) AS passed
FROM fact_of_files
UNION ALL SELECT table_name, row_count, NULL, NULL, NULL, row_count > 0 FROM dimension_sizes
