-- Each expected amount is an exact fraction of cents, taken to the nearest cent in integers.
WITH fractions AS (
    SELECT invoice_number, 'sales_usd' AS column_name, sales_usd AS stated,
           CAST(item_retail_price * 100 AS HUGEINT) * bottles_sold AS numerator, 1 AS denominator FROM staging_sales
    UNION ALL SELECT invoice_number, 'volume_sold_litres', volume_sold_litres,
           CAST(bottle_volume AS HUGEINT) * bottles_sold, 10 FROM staging_sales
    UNION ALL SELECT invoice_number, 'volume_sold_gallons', volume_sold_gallons,
           CAST(bottle_volume AS HUGEINT) * bottles_sold * 100000000, 3785411784 FROM staging_sales
), cents AS (
    SELECT *, sign(numerator) * ((2 * abs(numerator) + denominator) // (2 * denominator)) AS cents FROM fractions
)
SELECT invoice_number, column_name, stated, CAST(CAST(cents AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(24, 2)) AS expected
FROM cents
WHERE abs(stated - expected) > 0.01
