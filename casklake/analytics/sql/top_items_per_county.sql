WITH products AS (
    SELECT county_number, CAST(year(sales_date) AS INTEGER) AS year, description,
           CAST(coalesce(sum(bottles_sold), 0) AS BIGINT) AS bottles
    FROM staging_sales
    WHERE COLUMNS(['county_number', 'sales_date', 'description']) IS NOT NULL
    GROUP BY ALL
)
SELECT county_number, year, CAST(row_number() OVER (market ORDER BY bottles DESC, description) AS INTEGER) AS rank,
       description, bottles AS total_bottles_sold,
       CASE WHEN sum(bottles) OVER market > 0 THEN bottles / sum(bottles) OVER market END AS bottle_share
FROM products
WINDOW market AS (PARTITION BY county_number, year)
QUALIFY rank <= 5
