-- The fact of whichever cleansed tables stand in for fact_lines and fact_weather.
SELECT invoice_number, sales_date, store_number, county_number, item_number, vendor_number, bottles_sold,
       volume_sold_litres, item_cost_price, item_retail_price, sales_usd, climate_temp
FROM (SELECT *, year(sales_date) AS year, month(sales_date) AS month FROM fact_lines)
LEFT JOIN fact_weather USING (county, year, month)
