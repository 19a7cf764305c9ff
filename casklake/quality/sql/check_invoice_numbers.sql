SELECT invoice_number, count(*) AS row_count, count(DISTINCT line) AS version_count,
       CASE WHEN invoice_number IS NULL THEN 'missing' WHEN version_count = 1 THEN 'repeated'
            ELSE 'conflicting' END AS problem
FROM staging_sales AS line
GROUP BY invoice_number
HAVING invoice_number IS NULL OR count(*) > 1
