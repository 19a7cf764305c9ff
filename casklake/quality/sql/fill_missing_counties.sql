-- uses: cleansed_sales
WITH donors AS (
    SELECT store_number, sales_date, min(county) AS county FROM cleansed_sales
    WHERE county IS NOT NULL AND sales_date IS NOT NULL AND store_number IS NOT NULL
    GROUP BY ALL
)
SELECT gap.invoice_number, gap.store_number, gap.sales_date,
       coalesce(earlier.county, later.county) AS filled_county,
       coalesce(earlier.sales_date, later.sales_date) AS source_date
FROM (FROM staging_sales WHERE county IS NULL) AS gap
ASOF LEFT JOIN donors AS earlier ON earlier.store_number = gap.store_number AND gap.sales_date >= earlier.sales_date
ASOF LEFT JOIN donors AS later ON later.store_number = gap.store_number AND gap.sales_date < later.sales_date
