-- uses: raw_sales = sales_with_original_labels, cleansing_rules
SELECT original_county AS county, cleansing_rules.county AS proper_name, count(*) AS row_count
FROM cleansing_rules
GROUP BY 1, 2
