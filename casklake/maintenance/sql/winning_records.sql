-- uses: cleansed_deliveries
SELECT * FROM cleansed_deliveries
WHERE invoice_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_date DESC, record_id DESC) = 1
