-- uses: store_history
SELECT invoice_number, sales_date, line.store_number, sales_usd, version_number,
       store.store_name, store.address, store.city, store.zipcode, latitude, longitude
FROM staging_sales AS line
LEFT JOIN store_history AS store
    ON store.store_number = line.store_number AND sales_date >= valid_from AND (is_current OR sales_date < valid_to)
