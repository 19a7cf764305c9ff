-- uses: raw_sales = read_sales_csv, cleansing_rules
SELECT * FROM cleansing_rules
