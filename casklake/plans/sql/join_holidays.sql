-- uses: cleansed_holidays
SELECT invoice_number, sales_date, store_number, bottles_sold, sales_usd,
       holiday_name IS NOT NULL AS is_holiday, holiday_name
FROM staging_sales LEFT JOIN (SELECT DISTINCT * FROM cleansed_holidays) ON date = sales_date
