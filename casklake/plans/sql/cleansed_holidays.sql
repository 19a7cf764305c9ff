-- uses: day_first_dates
SELECT date, holiday AS holiday_name FROM staging_holidays LEFT JOIN day_first_dates USING (date_text)
