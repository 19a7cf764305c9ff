WITH purchases AS (
    SELECT vendor_number, store_number, sales_date,
           CAST(date_trunc('quarter', min(sales_date) OVER (PARTITION BY vendor_number, store_number)) AS DATE) AS cohort_start
    FROM staging_sales
    WHERE COLUMNS(['vendor_number', 'store_number', 'sales_date']) IS NOT NULL AND bottles_sold > 0
), cohorts AS (
    SELECT vendor_number, cohort_start, count(DISTINCT store_number) AS cohort_stores FROM purchases GROUP BY ALL
)
SELECT vendor_number, cohort_start, CAST(date_diff('quarter', cohort_start, sales_date) AS INTEGER) AS quarters_since,
       cohort_stores, count(DISTINCT store_number) AS active_stores, active_stores / cohort_stores AS retention
FROM purchases JOIN cohorts USING (vendor_number, cohort_start)
GROUP BY 1, 2, 3, 4
