SELECT DISTINCT invoice_number[:-4] AS order_code, item_number AS item
FROM staging_sales
WHERE item_number IS NOT NULL AND bottles_sold > 0 AND length(invoice_number) > 3
