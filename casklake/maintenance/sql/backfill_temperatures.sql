-- uses: fact_lines = cleansed_sales, fact_weather = merged_weather, fact_rules
SELECT * FROM fact_rules
