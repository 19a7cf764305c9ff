-- uses: csv_fields, day_first_dates
SELECT file_name, line, fields,
       fields[1] AS invoice_number,
       date AS sales_date,
       TRY_CAST(numbers[3] AS DOUBLE) AS store_number,
       fields[4] AS store_name,
       fields[5] AS address,
       fields[6] AS city,
       wholes[7] AS zipcode,
       fields[8] AS store_location,
       TRY_CAST(numbers[9] AS DOUBLE) AS county_number,
       fields[10] AS county,
       TRY_CAST(numbers[11] AS DOUBLE) AS category,
       fields[12] AS category_name,
       TRY_CAST(numbers[13] AS DOUBLE) AS vendor_number,
       fields[14] AS vendor_name,
       TRY_CAST(numbers[15] AS DOUBLE) AS item_number,
       fields[16] AS description,
       wholes[17] AS pack,
       wholes[18] AS bottle_volume,
       TRY_CAST(numbers[19] AS DECIMAL(10, 2)) AS item_cost_price,
       TRY_CAST(numbers[20] AS DECIMAL(10, 2)) AS item_retail_price,
       wholes[21] AS bottles_sold,
       TRY_CAST(numbers[22] AS DECIMAL(10, 2)) AS sales_usd,
       TRY_CAST(numbers[23] AS DECIMAL(10, 2)) AS volume_sold_litres,
       TRY_CAST(numbers[24] AS DECIMAL(10, 2)) AS volume_sold_gallons
FROM (
    SELECT *,
           list_transform(fields, lambda f: TRY_CAST(regexp_extract(f, '^[+-]?\d+$') AS INTEGER)) AS wholes,
           list_transform(fields, lambda f: regexp_extract(f, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')) AS numbers
    FROM csv_fields
)
LEFT JOIN day_first_dates ON date_text = fields[2]
