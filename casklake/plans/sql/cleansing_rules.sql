-- The sales cleansing rules, applied to whichever table stands in for raw_sales.
SELECT * REPLACE (
           array_to_string(
               list_transform(string_split(county, ' '), lambda word: upper(word[1]) || lower(word[2:])), ' '
           ) AS county,
           -- The known variant spellings of category names, and the standard spelling of each.
           CASE category_name
               WHEN 'American Cordials & Liqueur' THEN 'American Cordials & Liqueurs'
               WHEN 'American Vodkas' THEN 'American Vodka'
               WHEN 'Cocktails /RTD' THEN 'Cocktails / RTD'
               WHEN 'Imported Cordials & Liqueur' THEN 'Imported Cordials & Liqueurs'
               WHEN 'Imported Distilled Spirits Specialty' THEN 'Imported Distilled Spirit Specialty'
               WHEN 'Imported Vodkas' THEN 'Imported Vodka'
               WHEN 'Temporary &  Specialty Packages' THEN 'Temporary & Specialty Packages'
               ELSE category_name
           END AS category_name
       ),
       replace(string_split(store_location, ' ')[3], ')', '') AS latitude,
       replace(string_split(store_location, ' ')[2], '(', '') AS longitude
FROM raw_sales
