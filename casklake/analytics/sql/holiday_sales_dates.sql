-- uses: dim_time
SELECT sales_date, holiday_name, weekday, count(*) AS line_count,
       CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend
FROM dim_time JOIN staging_sales USING (sales_date)
WHERE is_holiday
GROUP BY ALL
