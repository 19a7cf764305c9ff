-- uses: cleansed_sales
WITH daily AS (
    SELECT store_number, sales_date,
           struct_pack(store_name, address, city, zipcode, latitude, longitude) AS version
    FROM cleansed_sales
    WHERE store_number IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY store_number, sales_date, store_name, address, city, zipcode, latitude, longitude
    QUALIFY row_number() OVER (
        PARTITION BY store_number, sales_date ORDER BY count(*) DESC, store_name, address, city, zipcode, latitude, longitude
    ) = 1
), runs AS (
    SELECT * FROM daily
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY store_number ORDER BY sales_date)
)
SELECT store_number, version.*, sales_date AS valid_from, lead(sales_date) OVER store AS valid_to,
       lead(sales_date) OVER store IS NULL AS is_current, CAST(row_number() OVER store AS INTEGER) AS version_number
FROM runs
WINDOW store AS (PARTITION BY store_number ORDER BY sales_date)
