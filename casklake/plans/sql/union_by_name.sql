SELECT * FROM staging_sales UNION ALL BY NAME SELECT * FROM weekly_sales
