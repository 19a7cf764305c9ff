-- uses: cleansed_sales, cleansed_deliveries
SELECT * FROM cleansed_sales UNION ALL BY NAME SELECT * FROM cleansed_deliveries
