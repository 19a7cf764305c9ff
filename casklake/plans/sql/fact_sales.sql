-- uses: fact_lines = cleansed_sales, fact_weather = cleansed_weather, fact_rules
SELECT * FROM fact_rules
