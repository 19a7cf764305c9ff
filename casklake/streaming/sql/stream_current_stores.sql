-- uses: cleansed_deliveries
SELECT store_number, store_name, address, city, zipcode, latitude, longitude,
       min(sales_date) OVER store AS first_sale, max(sales_date) OVER store AS last_sale
FROM cleansed_deliveries
WHERE store_number IS NOT NULL
WINDOW store AS (PARTITION BY store_number)
QUALIFY row_number() OVER (store ORDER BY sales_date DESC NULLS LAST, delivery_date DESC, record_id DESC) = 1
