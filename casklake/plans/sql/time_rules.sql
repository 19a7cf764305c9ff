-- The time dimension of whichever cleansed tables stand in for time_lines and time_holidays.
SELECT sales_date,
       CAST(strftime(sales_date, '%d') AS INTEGER) AS day,
       CAST(strftime(sales_date, '%V') AS INTEGER) AS week,
       CAST(strftime(sales_date, '%m') AS INTEGER) AS month,
       CAST(strftime(sales_date, '%Y') AS INTEGER) AS year,
       CAST(strftime(sales_date, '%w') AS INTEGER) + 1 AS weekday,
       holiday_name IS NOT NULL AS is_holiday,
       holiday_name
FROM (SELECT DISTINCT sales_date FROM time_lines)
LEFT JOIN (SELECT DISTINCT date AS sales_date, holiday_name FROM time_holidays) USING (sales_date)
