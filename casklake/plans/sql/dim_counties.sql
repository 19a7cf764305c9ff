-- uses: cleansed_sales
SELECT DISTINCT county_number, county FROM cleansed_sales
