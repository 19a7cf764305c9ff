-- uses: cleansed_sales
WITH prices AS (
    SELECT category_name, item_number, CAST(sum(sales_usd) AS DOUBLE) / sum(volume_sold_litres) AS price_per_litre
    FROM cleansed_sales
    WHERE item_number IS NOT NULL AND category_name IS NOT NULL AND sales_usd > 0 AND volume_sold_litres > 0
    GROUP BY ALL
)
SELECT *, count(*) OVER category AS category_items, median(price_per_litre) OVER category AS category_median,
       price_per_litre / median(price_per_litre) OVER category AS price_index
FROM prices
WINDOW category AS (PARTITION BY category_name)
