WITH lines AS (
    SELECT item_number, store_number, sales_date, bottles_sold,
           min(sales_date) OVER (PARTITION BY item_number) AS launch_date,
           min(sales_date) OVER () AS first_date, max(sales_date) OVER () AS last_date
    FROM staging_sales
    WHERE COLUMNS(['item_number', 'store_number', 'sales_date']) IS NOT NULL AND bottles_sold > 0
), weeks AS (
    SELECT *, (sales_date - launch_date) // 7 AS sold_in, CAST(unnest(range(13)) AS INTEGER) AS week_number
    FROM lines
    WHERE launch_date - first_date >= 90
)
SELECT item_number, week_number, launch_date,
       CAST(coalesce(sum(bottles_sold) FILTER (sold_in = week_number), 0) AS BIGINT) AS bottles,
       count(DISTINCT store_number) FILTER (sold_in <= week_number)
           - count(DISTINCT store_number) FILTER (sold_in < week_number) AS new_stores,
       count(DISTINCT store_number) FILTER (sold_in <= week_number) AS stores_reached
FROM weeks
WHERE launch_date + 7 * week_number <= last_date
GROUP BY ALL
