-- uses: cleansed_sales
SELECT DISTINCT store_number, store_name, address, city, zipcode, latitude, longitude FROM cleansed_sales
