-- uses: cleansed_sales
SELECT CAST(grouping(year, county, category_name) AS INTEGER) AS level, year, county, category_name,
       count(*) AS line_count, count(DISTINCT store_number) AS store_count,
       CAST(coalesce(sum(bottles_sold), 0) AS BIGINT) AS total_bottles,
       CAST(coalesce(sum(volume_sold_litres), 0) AS DECIMAL(20, 2)) AS total_litres,
       CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend
FROM (SELECT *, CAST(year(sales_date) AS INTEGER) AS year FROM cleansed_sales)
GROUP BY CUBE (year, county, category_name)
HAVING count(*) > 0
