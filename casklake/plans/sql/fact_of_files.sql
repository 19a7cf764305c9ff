-- uses: fact_lines = cleanse_sales, fact_weather = cleanse_weather, fact_rules
SELECT * FROM fact_rules
