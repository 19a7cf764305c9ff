SELECT delivery_date, count(*) AS received_rows, count(DISTINCT record_id) AS record_count,
       count(DISTINCT record_id) FILTER (invoice_number IS NULL) AS null_invoices,
       count(DISTINCT record_id) FILTER (sales_date IS NULL) AS undated_records,
       count(DISTINCT record_id) FILTER (delivery_date - sales_date > 7) AS late_records,
       CAST(max(delivery_date - sales_date) AS INTEGER) AS longest_delay
FROM weekly_sales
GROUP BY delivery_date
