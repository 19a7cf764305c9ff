-- uses: time_lines = staging_sales, time_holidays = cleansed_holidays, time_rules
SELECT * FROM time_rules
