-- uses: cleansed_sales
WITH lines AS (
    SELECT *, CAST(year(sales_date) AS INTEGER) AS year FROM cleansed_sales WHERE sales_date IS NOT NULL
), totals AS (
    SELECT category_name, year + later AS year, sum(sales_usd) FILTER (later = 0) AS spend,
           sum(sales_usd) FILTER (later = 1) AS old_spend
    FROM lines, (VALUES (0), (1)) AS shifts(later)
    GROUP BY ALL
), items AS (
    SELECT category_name, item_number, year + later AS year,
           sum(bottles_sold) FILTER (later = 0) AS bottles, sum(sales_usd) FILTER (later = 0) AS spend,
           sum(bottles_sold) FILTER (later = 1) AS old_bottles, sum(sales_usd) FILTER (later = 1) AS old_spend
    FROM lines, (VALUES (0), (1)) AS shifts(later)
    WHERE item_number IS NOT NULL AND sales_usd IS NOT NULL AND bottles_sold > 0
    GROUP BY ALL
), effects AS (
    SELECT category_name, year,
           sum((bottles - old_bottles) * (CAST(old_spend AS DOUBLE) / old_bottles)) AS volume,
           sum(spend - bottles * (CAST(old_spend AS DOUBLE) / old_bottles)) AS price,
           sum(spend) FILTER (old_spend IS NULL) AS gained, sum(old_spend) FILTER (spend IS NULL) AS lost,
           coalesce(sum(spend), 0) - coalesce(sum(old_spend), 0) AS explained
    FROM items
    GROUP BY ALL
)
SELECT t.category_name, t.year, CAST(coalesce(old_spend, 0) AS DECIMAL(20, 2)) AS previous_spend,
       coalesce(volume, 0) AS volume_effect, coalesce(price, 0) AS price_effect,
       CAST(coalesce(gained, 0) AS DECIMAL(20, 2)) AS new_item_spend,
       CAST(coalesce(lost, 0) AS DECIMAL(20, 2)) AS dropped_item_spend,
       CAST(coalesce(spend, 0) - coalesce(old_spend, 0) - coalesce(explained, 0) AS DECIMAL(20, 2)) AS other_change,
       CAST(coalesce(spend, 0) AS DECIMAL(20, 2)) AS total_spend,
       (SELECT count(DISTINCT (year, month(sales_date))) FROM lines WHERE year IN (t.year, t.year - 1)) < 24 AS is_partial
FROM totals AS t LEFT JOIN effects AS e ON e.category_name IS NOT DISTINCT FROM t.category_name AND e.year = t.year
WHERE t.year > (SELECT min(year) FROM lines) AND t.year <= (SELECT max(year) FROM lines)
