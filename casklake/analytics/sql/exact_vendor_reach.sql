SELECT vendor_number, year, month, count(*) AS line_count, count(DISTINCT store_number) AS store_count
FROM (SELECT *, year(sales_date) AS year, month(sales_date) AS month FROM staging_sales)
WHERE COLUMNS(['vendor_number', 'store_number', 'sales_date']) IS NOT NULL
GROUP BY vendor_number, ROLLUP (year, month)
