-- uses: cleansed_sales
WITH vendors AS (
    SELECT CAST(year(sales_date) AS INTEGER) AS year, category_name, vendor_number,
           CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend
    FROM cleansed_sales
    WHERE vendor_number IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, CAST(rank() OVER (market ORDER BY total_spend DESC) AS INTEGER) AS rank,
           CASE WHEN sum(total_spend) OVER market > 0
                THEN CAST(total_spend AS DOUBLE) / sum(total_spend) OVER market END AS market_share
    FROM vendors
    WINDOW market AS (PARTITION BY year, category_name)
)
SELECT *, sum(market_share * market_share) OVER (PARTITION BY year, category_name) AS concentration FROM shares
