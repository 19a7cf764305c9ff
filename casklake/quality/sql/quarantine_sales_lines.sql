-- uses: typed_lines
WITH judged AS (
    SELECT file_name, line,
           concat_ws(',',
               CASE WHEN fields[2] IS NOT NULL AND sales_date IS NULL THEN 'sales_date' END,
               CASE WHEN fields[3] IS NOT NULL AND store_number IS NULL THEN 'store_number' END,
               CASE WHEN fields[7] IS NOT NULL AND zipcode IS NULL THEN 'zipcode' END,
               CASE WHEN fields[9] IS NOT NULL AND county_number IS NULL THEN 'county_number' END,
               CASE WHEN fields[11] IS NOT NULL AND category IS NULL THEN 'category' END,
               CASE WHEN fields[13] IS NOT NULL AND vendor_number IS NULL THEN 'vendor_number' END,
               CASE WHEN fields[15] IS NOT NULL AND item_number IS NULL THEN 'item_number' END,
               CASE WHEN fields[17] IS NOT NULL AND pack IS NULL THEN 'pack' END,
               CASE WHEN fields[18] IS NOT NULL AND bottle_volume IS NULL THEN 'bottle_volume' END,
               CASE WHEN fields[19] IS NOT NULL AND item_cost_price IS NULL THEN 'item_cost_price' END,
               CASE WHEN fields[20] IS NOT NULL AND item_retail_price IS NULL THEN 'item_retail_price' END,
               CASE WHEN fields[21] IS NOT NULL AND bottles_sold IS NULL THEN 'bottles_sold' END,
               CASE WHEN fields[22] IS NOT NULL AND sales_usd IS NULL THEN 'sales_usd' END,
               CASE WHEN fields[23] IS NOT NULL AND volume_sold_litres IS NULL THEN 'volume_sold_litres' END,
               CASE WHEN fields[24] IS NOT NULL AND volume_sold_gallons IS NULL THEN 'volume_sold_gallons' END
           ) AS unfit,
           CASE WHEN len(fields) <> 24 THEN 'field_count' WHEN invoice_number IS NULL THEN 'missing_invoice'
                WHEN unfit <> '' THEN 'bad_value' END AS reason
    FROM typed_lines
)
SELECT file_name, line, reason, CASE WHEN reason = 'bad_value' THEN unfit END AS bad_columns
FROM judged
WHERE reason IS NOT NULL
