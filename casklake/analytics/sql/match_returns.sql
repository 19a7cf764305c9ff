WITH purchases AS (
    SELECT store_number, item_number, sales_date AS purchase_date, CAST(sum(bottles_sold) AS BIGINT) AS bottles_purchased
    FROM staging_sales
    WHERE bottles_sold > 0
    GROUP BY ALL
), returns AS (
    SELECT row_number() OVER () AS line, invoice_number, sales_date, store_number, item_number,
           -CAST(bottles_sold AS BIGINT) AS bottles_returned
    FROM staging_sales
    WHERE bottles_sold < 0
), traced AS (
    SELECT r.* EXCLUDE (line), purchase_date, bottles_purchased
    FROM returns AS r
    LEFT JOIN purchases AS p
        ON p.store_number = r.store_number AND p.item_number = r.item_number AND purchase_date <= sales_date
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY purchase_date DESC) = 1
)
SELECT *,
       CAST(bottles_purchased - sum(bottles_returned) OVER (
           PARTITION BY store_number, item_number, purchase_date
           ORDER BY sales_date, invoice_number NULLS FIRST, bottles_returned ROWS UNBOUNDED PRECEDING
       ) AS BIGINT) AS bottles_left,
       CASE WHEN sales_date IS NULL OR store_number IS NULL OR item_number IS NULL THEN 'untraceable'
            WHEN purchase_date IS NULL THEN 'no_purchase'
            WHEN bottles_left < 0 THEN 'exceeds_purchase'
            ELSE 'matched' END AS status
FROM traced
