-- uses: raw_sales = sales_with_original_labels, cleansing_rules
SELECT original_category AS category_name, cleansing_rules.category_name AS corrected_name, count(*) AS row_count
FROM cleansing_rules
GROUP BY 1, 2
