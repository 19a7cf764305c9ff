-- uses: winning_records
SELECT CAST(date_trunc('week', sales_date) AS DATE) AS week_start, county_number, count(*) AS line_count,
       CAST(coalesce(sum(bottles_sold), 0) AS BIGINT) AS total_bottles,
       CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend
FROM winning_records
WHERE sales_date IS NOT NULL
GROUP BY ALL
