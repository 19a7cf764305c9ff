-- uses: current_lines
SELECT sales_date, county_number, count(*) AS line_count, count(DISTINCT store_number) AS store_count,
       CAST(coalesce(sum(bottles_sold), 0) AS BIGINT) AS total_bottles,
       CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend
FROM current_lines
WHERE sales_date IS NOT NULL
GROUP BY ALL
