-- uses: weekly_fact_merge
SELECT CAST(year(sales_date) AS INTEGER) AS sales_year, CAST(month(sales_date) AS INTEGER) AS sales_month,
       count(*) AS row_count, CAST(coalesce(sum(bottles_sold), 0) AS BIGINT) AS total_bottles,
       CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend, count(*) AS stored_rows
FROM weekly_fact_merge
GROUP BY ALL
