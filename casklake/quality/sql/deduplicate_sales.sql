-- uses: cleansed_sales
SELECT *
FROM (SELECT *, count(*) AS copy_count FROM cleansed_sales WHERE invoice_number IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY invoice_number) = 1
