-- uses: fact_sales
SELECT CAST(year(sales_date) AS INTEGER) AS sales_year, CAST(month(sales_date) AS INTEGER) AS sales_month,
       count(*) FILTER (NOT in_fact) AS source_rows, count(*) FILTER (in_fact) AS fact_rows,
       CAST(coalesce(sum(sales_usd) FILTER (NOT in_fact), 0) AS DECIMAL(20, 2)) AS source_spend,
       CAST(coalesce(sum(sales_usd) FILTER (in_fact), 0) AS DECIMAL(20, 2)) AS fact_spend,
       source_rows = fact_rows AND source_spend = fact_spend AS passed
FROM (
    SELECT sales_date, sales_usd, false AS in_fact FROM staging_sales
    UNION ALL SELECT sales_date, sales_usd, true FROM fact_sales
)
GROUP BY 1, 2
