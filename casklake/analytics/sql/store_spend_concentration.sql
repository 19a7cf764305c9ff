WITH ranked AS (
    SELECT store_number, row_number() OVER best_first AS rank, total_spend,
           CAST(sum(total_spend) OVER best_first AS DECIMAL(20, 2)) AS cumulative_spend,
           CAST(sum(total_spend) OVER () AS DOUBLE) AS market
    FROM (
        SELECT store_number, CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend FROM staging_sales
        WHERE store_number IS NOT NULL
        GROUP BY ALL
    )
    WINDOW best_first AS (ORDER BY total_spend DESC, store_number)
)
SELECT * EXCLUDE (market), CASE WHEN market > 0 THEN total_spend / market END AS spend_share,
       CASE WHEN market > 0 THEN cumulative_spend / market END AS cumulative_share
FROM ranked
