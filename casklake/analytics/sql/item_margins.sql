SELECT item_number, CAST(year(sales_date) AS INTEGER) AS year, CAST(sum(bottles_sold) AS BIGINT) AS total_bottles,
       CAST(sum(CAST(item_retail_price AS DECIMAL(21, 2)) * bottles_sold) AS DECIMAL(31, 2)) AS retail_value,
       CAST(sum(CAST(item_cost_price AS DECIMAL(21, 2)) * bottles_sold) AS DECIMAL(31, 2)) AS cost_value,
       retail_value - cost_value AS margin,
       CASE WHEN cost_value > 0 THEN CAST(margin AS DOUBLE) / cost_value END AS markup
FROM staging_sales
WHERE COLUMNS(['item_number', 'sales_date', 'bottles_sold', 'item_cost_price', 'item_retail_price']) IS NOT NULL
GROUP BY 1, 2
