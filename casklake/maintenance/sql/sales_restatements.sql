WITH moments AS (
    SELECT DISTINCT delivery_date AS moment, is_after FROM weekly_sales, (VALUES (false), (true)) AS sides(is_after)
), winners AS (
    SELECT moment, is_after, invoice_number, sales_date, sales_usd
    FROM moments JOIN weekly_sales ON delivery_date < moment OR (is_after AND delivery_date = moment)
    WHERE invoice_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY moment, is_after, invoice_number ORDER BY delivery_date DESC, record_id DESC) = 1
), states AS (
    FROM winners
    UNION ALL
    SELECT moment, is_after, invoice_number, sales_date, sales_usd
    FROM (FROM moments, staging_sales) ANTI JOIN winners USING (moment, is_after, invoice_number)
), figures AS (
    SELECT moment AS delivery_date, CAST(date_trunc('month', sales_date) AS DATE) AS month_start,
           count(*) FILTER (NOT is_after) AS lines_before, count(*) FILTER (is_after) AS lines_after,
           count(*) FILTER (is_new) AS new_lines,
           CAST(coalesce(sum(sales_usd) FILTER (NOT is_after), 0) AS DECIMAL(20, 2)) AS spend_before,
           CAST(coalesce(sum(sales_usd) FILTER (is_after), 0) AS DECIMAL(20, 2)) AS spend_after,
           CAST(coalesce(sum(sales_usd) FILTER (is_new), 0) AS DECIMAL(20, 2)) AS new_spend
    FROM (
        SELECT *, invoice_number IS NOT NULL AND bool_and(is_after) OVER (PARTITION BY moment, invoice_number) AS is_new
        FROM states
    )
    GROUP BY ALL
)
SELECT *, CAST(spend_after - spend_before - new_spend AS DECIMAL(20, 2)) AS corrected_spend
FROM figures
WHERE lines_before <> lines_after OR spend_before <> spend_after
