-- uses: fact_sales, items_current
SELECT fact_sales.*, description, category_name, bottle_volume, pack
FROM fact_sales LEFT JOIN items_current USING (item_number)
