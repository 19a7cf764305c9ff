-- uses: raw_sales = staging_sales, cleansing_rules
SELECT * FROM cleansing_rules
