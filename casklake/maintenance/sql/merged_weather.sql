-- uses: cleansed_weather, cleanse_weather
WITH measured AS (
    SELECT * FROM cleanse_weather WHERE COLUMNS(['county', 'year', 'month', 'climate_temp']) IS NOT NULL
)
SELECT * FROM cleansed_weather ANTI JOIN measured USING (county, year, month)
UNION ALL SELECT * FROM measured
