-- uses: cleansed_sales, winning_records
SELECT * FROM cleansed_sales ANTI JOIN winning_records USING (invoice_number)
UNION ALL SELECT * EXCLUDE (record_id, delivery_date) FROM winning_records
