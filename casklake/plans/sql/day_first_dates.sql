-- Every way to write each date of two centuries as day/month/year, to look date texts up in.
WITH starts AS (
    SELECT CAST(day AS DATE) AS date,
           unnest(list_distinct(
               [strftime(day, '%d/%m/'), strftime(day, '%-d/%m/'), strftime(day, '%d/%-m/'), strftime(day, '%-d/%-m/')]
           )) AS day_and_month
    FROM range(DATE '1900-01-01', DATE '2100-01-01', INTERVAL 1 DAY) AS days(day)
)
SELECT day_and_month || strftime(date, '%Y') AS date_text, date FROM starts
UNION ALL SELECT day_and_month || strftime(date, '%y'), date FROM starts WHERE year(date) BETWEEN 1950 AND 2049
