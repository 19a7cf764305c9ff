WITH RECURSIVE stores AS (
    SELECT DISTINCT store_number, nullif(lower(trim(COLUMNS(['store_name', 'address', 'city']), ' ')), '') AS "\0"
    FROM staging_sales
    WHERE store_number IS NOT NULL
), links AS (
    SELECT DISTINCT a.store_number AS here, b.store_number AS there
    FROM stores AS a JOIN stores AS b ON a.city = b.city AND (a.address = b.address OR a.store_name = b.store_name)
), reached AS (
    SELECT store_number, store_number AS other FROM stores
    UNION SELECT store_number, there FROM reached JOIN links ON here = other
)
SELECT store_number, min(other) AS group_number, count(*) AS group_size FROM reached GROUP BY store_number
