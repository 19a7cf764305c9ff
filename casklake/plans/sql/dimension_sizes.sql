-- uses: time_rules
SELECT table_name, count(present) AS row_count, count(DISTINCT key) AS key_count
FROM (SELECT unnest(['items', 'vendors', 'counties', 'stores', 'time']) AS table_name)
LEFT JOIN (
    SELECT 'items' AS table_name, item_number AS key, 1 AS present FROM time_lines
    GROUP BY item_number, description, category_name, bottle_volume, pack
    UNION ALL SELECT 'vendors', vendor_number, 1 FROM time_lines GROUP BY vendor_number, vendor_name
    UNION ALL SELECT 'counties', county_number, 1 FROM time_lines GROUP BY county_number, county
    UNION ALL SELECT 'stores', store_number, 1 FROM time_lines
    GROUP BY store_number, store_name, address, city, zipcode, latitude, longitude
    UNION ALL SELECT 'time', epoch(sales_date), 1 FROM time_rules
) USING (table_name)
GROUP BY table_name
