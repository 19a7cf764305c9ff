-- uses: fact_sales
SELECT CAST(year(sales_date) AS INTEGER) AS year, CAST(dayofweek(sales_date) + 1 AS INTEGER) AS weekday, vendor_number,
       min((SELECT min(vendor_name) FROM staging_sales AS s WHERE s.vendor_number = f.vendor_number)) AS vendor_name,
       count(*) AS line_count, CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend
FROM fact_sales AS f
GROUP BY 1, 2, 3
