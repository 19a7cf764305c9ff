SELECT *, category_name AS original_category, county AS original_county FROM staging_sales
