WITH quartiles AS (
    SELECT item_number, quantile_cont(CAST(sales_usd * 100 AS BIGINT), [0.25, 0.75]) AS cents
    FROM staging_sales
    GROUP BY item_number
), fences AS (
    SELECT item_number,
           CAST(CAST(4 * cents[1] - 3 * cents[2] AS DECIMAL(16, 2)) * 0.01 AS DECIMAL(14, 4)) AS lower_fence,
           CAST(CAST(4 * cents[2] - 3 * cents[1] AS DECIMAL(16, 2)) * 0.01 AS DECIMAL(14, 4)) AS upper_fence
    FROM quartiles
)
SELECT invoice_number, sales_date, store_number, item_number, sales_usd, lower_fence, upper_fence
FROM staging_sales JOIN fences USING (item_number)
WHERE sales_usd < lower_fence OR sales_usd > upper_fence
