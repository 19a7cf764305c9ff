-- uses: cleansed_holidays
SELECT is_holiday, count(DISTINCT sales_date) AS sales_days,
       CAST(coalesce(sum(sales_usd), 0) AS DECIMAL(20, 2)) AS total_spend,
       CAST(total_spend AS DOUBLE) / sales_days AS spend_per_day
FROM (
    SELECT *, EXISTS (FROM cleansed_holidays WHERE date = sales_date AND holiday_name IS NOT NULL) AS is_holiday
    FROM staging_sales
    WHERE sales_date IS NOT NULL
)
GROUP BY is_holiday
