-- uses: cleansed_sales
WITH purchases AS (
    SELECT * FROM cleansed_sales
    WHERE COLUMNS(['store_number', 'vendor_number', 'category_name']) IS NOT NULL AND sales_usd > 0
), buyers AS (
    SELECT category_name, store_number, CAST(sum(sales_usd) AS DECIMAL(20, 2)) AS category_spend FROM purchases GROUP BY ALL
)
SELECT vendor_number, category_name,
       CAST(row_number() OVER (PARTITION BY vendor_number, category_name ORDER BY category_spend DESC, store_number)
            AS INTEGER) AS rank,
       store_number, category_spend
FROM (SELECT DISTINCT vendor_number, category_name FROM purchases)
JOIN buyers USING (category_name)
ANTI JOIN purchases USING (vendor_number, category_name, store_number)
QUALIFY rank <= 5
