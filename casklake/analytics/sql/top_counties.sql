-- uses: fact_sales, dim_counties
SELECT CAST(row_number() OVER (ORDER BY sum(sales_usd) DESC NULLS LAST, county NULLS LAST) AS INTEGER) AS rank,
       county, CAST(sum(sales_usd) AS DECIMAL(20, 2)) AS total_spend
FROM fact_sales LEFT JOIN dim_counties USING (county_number)
GROUP BY county
QUALIFY rank <= 5
