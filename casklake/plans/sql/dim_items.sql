-- uses: cleansed_sales
SELECT DISTINCT item_number, description, category_name, bottle_volume, pack FROM cleansed_sales
