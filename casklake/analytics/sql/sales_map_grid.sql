-- uses: placed_sales
SELECT floor(north * 4) / 4 AS cell_latitude, floor(east * 4) / 4 AS cell_longitude, count(*) AS line_count,
       count(DISTINCT store_number) AS store_count, CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend
FROM placed_sales
GROUP BY ALL
