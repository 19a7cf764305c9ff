-- uses: day_first_dates
SELECT date, record ->> 'Holiday' AS holiday_name
FROM (
    SELECT unnest(json_extract(CASE WHEN json_valid(content) THEN content ELSE '[]' END, '$[*]')) AS record
    FROM holiday_json
)
LEFT JOIN day_first_dates ON date_text = (record ->> 'Date')
