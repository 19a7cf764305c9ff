-- uses: sales_with_temperature
SELECT CAST(floor(temperature / 10) * 10 AS BIGINT) AS band_start, count(DISTINCT (county, year, month)) AS county_months,
       CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend,
       CAST(total_spend AS DOUBLE) / county_months AS mean_spend
FROM sales_with_temperature
GROUP BY band_start
