-- uses: cleansed_sales
SELECT *
FROM (SELECT *, year(sales_date) AS year, month(sales_date) AS month FROM cleansed_sales)
JOIN (
    SELECT county, year, month, avg(average_temperature) AS temperature FROM staging_weather
    WHERE isfinite(average_temperature)
    GROUP BY ALL
) USING (county, year, month)
