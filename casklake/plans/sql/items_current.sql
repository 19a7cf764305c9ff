-- uses: cleansed_sales
SELECT item_number, description, category_name, bottle_volume, pack,
       min(sales_date) OVER item AS first_sold, max(sales_date) OVER item AS last_sold,
       count(DISTINCT (description, category_name, bottle_volume, pack)) OVER item AS version_count
FROM cleansed_sales
WHERE item_number IS NOT NULL
WINDOW item AS (PARTITION BY item_number)
QUALIFY row_number() OVER (
    item ORDER BY sales_date DESC, invoice_number DESC, description DESC, category_name DESC, bottle_volume DESC, pack DESC
) = 1
