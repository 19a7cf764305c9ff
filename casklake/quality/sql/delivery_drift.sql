WITH delivered AS (
    SELECT delivery_date, column_name, count(*) FILTER (missing) AS missing_count, count(*) AS row_count
    FROM (
        UNPIVOT (SELECT delivery_date, COLUMNS(* EXCLUDE (record_id, delivery_date)) IS NULL FROM weekly_sales)
        ON COLUMNS(* EXCLUDE (delivery_date)) INTO NAME column_name VALUE missing
    )
    GROUP BY delivery_date, column_name
), usual AS (
    SELECT column_name, count(*) FILTER (missing) / count(*) AS usual_share
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM staging_sales) ON COLUMNS(*) INTO NAME column_name VALUE missing)
    GROUP BY column_name
)
SELECT delivered.*, missing_count / row_count AS missing_share, usual_share,
       missing_count - 2 * row_count * usual_share > 4 * sqrt(row_count * usual_share * (1 - usual_share)) + 5 AS drifted
FROM delivered LEFT JOIN usual USING (column_name)
