-- uses: raw_sales = weekly_sales, cleansing_rules
SELECT * FROM cleansing_rules
