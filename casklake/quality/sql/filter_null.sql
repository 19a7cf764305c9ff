-- uses: fact_sales
SELECT * FROM fact_sales WHERE invoice_number IS NULL
