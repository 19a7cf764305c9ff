SELECT delivery_date, count(*) AS record_count, count(*) - count(invoice_number) AS null_invoices,
       null_invoices = 0 AS passed, if(passed, record_count, 0) AS published_rows, if(passed, 0, record_count) AS held_rows
FROM (SELECT DISTINCT * FROM weekly_sales)
GROUP BY delivery_date
