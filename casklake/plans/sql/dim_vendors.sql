SELECT DISTINCT vendor_number, vendor_name FROM staging_sales
