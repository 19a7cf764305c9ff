WITH lines AS (
    SELECT * FROM staging_sales WHERE COLUMNS(['item_number', 'sales_date', 'item_retail_price']) IS NOT NULL
), prices AS (
    SELECT item_number, sales_date AS change_date, item_retail_price AS new_price FROM lines
    GROUP BY item_number, sales_date, item_retail_price
    QUALIFY row_number() OVER (PARTITION BY item_number, sales_date ORDER BY count(*) DESC, item_retail_price DESC) = 1
), changes AS (
    SELECT item_number, change_date, lag(new_price) OVER (PARTITION BY item_number ORDER BY change_date) AS old_price,
           new_price
    FROM prices
    QUALIFY old_price <> new_price
)
SELECT changes.*,
       CAST(coalesce(sum(bottles_sold) FILTER (sales_date < change_date), 0) AS BIGINT) AS bottles_before,
       CAST(coalesce(sum(bottles_sold) FILTER (sales_date >= change_date), 0) AS BIGINT) AS bottles_after
FROM changes JOIN lines ON lines.item_number = changes.item_number AND sales_date - change_date BETWEEN -28 AND 27
GROUP BY ALL
