-- uses: fact_lines = current_lines, fact_weather = cleansed_weather, fact_rules
SELECT * FROM fact_rules
