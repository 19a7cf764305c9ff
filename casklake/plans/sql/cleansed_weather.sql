SELECT * RENAME (average_temperature AS climate_temp) FROM staging_weather
