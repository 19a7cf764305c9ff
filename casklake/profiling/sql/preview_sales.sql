-- uses: cleansed_sales
SELECT * FROM cleansed_sales ORDER BY ALL NULLS LAST LIMIT 5
