-- uses: placed_sales
SELECT store_location, latitude, longitude, north IS NOT NULL AS is_valid, count(*) AS row_count
FROM placed_sales
GROUP BY ALL
