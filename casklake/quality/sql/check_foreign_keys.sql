-- uses: fact_sales, dim_items, dim_vendors, dim_counties, dim_stores, dim_time
WITH matches AS (
    SELECT 'items' AS table_name, item_number IS NULL AS no_key,
           (SELECT count(*) FROM dim_items AS d WHERE d.item_number = f.item_number) AS found FROM fact_sales AS f
    UNION ALL SELECT 'vendors', vendor_number IS NULL,
           (SELECT count(*) FROM dim_vendors AS d WHERE d.vendor_number = f.vendor_number) FROM fact_sales AS f
    UNION ALL SELECT 'counties', county_number IS NULL,
           (SELECT count(*) FROM dim_counties AS d WHERE d.county_number = f.county_number) FROM fact_sales AS f
    UNION ALL SELECT 'stores', store_number IS NULL,
           (SELECT count(*) FROM dim_stores AS d WHERE d.store_number = f.store_number) FROM fact_sales AS f
    UNION ALL SELECT 'time', sales_date IS NULL,
           (SELECT count(*) FROM dim_time AS d WHERE d.sales_date = f.sales_date) FROM fact_sales AS f
), faults AS (
    SELECT table_name, found, CASE WHEN no_key THEN 'fact_key_not_null' WHEN found = 0 THEN 'fact_key_found'
                                   WHEN found > 1 THEN 'fact_key_found_once' END AS check_name
    FROM matches
)
SELECT table_name, check_name, count(found) AS observed, count(found) = 0 AS passed
FROM (
    SELECT table_name, unnest(['fact_key_not_null', 'fact_key_found', 'fact_key_found_once']) AS check_name
    FROM (SELECT unnest(['items', 'vendors', 'counties', 'stores', 'time']) AS table_name)
)
LEFT JOIN faults USING (table_name, check_name)
GROUP BY ALL
