-- uses: cleansed_sales
WITH lines AS (
    SELECT 'items' AS table_name, item_number AS key_value,
           json_array(description, category_name, bottle_volume, pack) AS version, sales_usd FROM cleansed_sales
    UNION ALL SELECT 'vendors', vendor_number, json_array(vendor_name), sales_usd FROM cleansed_sales
    UNION ALL SELECT 'counties', county_number, json_array(county), sales_usd FROM cleansed_sales
    UNION ALL SELECT 'stores', store_number, json_array(store_name, address, city, zipcode, latitude, longitude), sales_usd
    FROM cleansed_sales
)
SELECT table_name, key_value, count(DISTINCT version) AS version_count, count(*) AS line_count,
       CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend,
       CAST(total_spend * (version_count - 1) AS DECIMAL(38, 2)) AS overcounted_spend
FROM lines
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING version_count > 1
