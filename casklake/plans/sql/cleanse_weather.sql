WITH files AS (
    SELECT list_transform(
               list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: trim(line) <> ''),
               lambda line: list_transform(
                   regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                   lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               )
           ) AS lines
    FROM weather_csv
)
SELECT fields[list_position(header, 'County')] AS county,
       fields[list_position(header, 'State')] AS state,
       TRY_CAST(fields[list_position(header, 'Average Temperature')] AS DOUBLE) AS climate_temp,
       TRY_CAST(fields[list_position(header, 'Latitude (generated)')] AS DOUBLE) AS latitude_generated,
       TRY_CAST(fields[list_position(header, 'Longitude (generated)')] AS DOUBLE) AS longitude_generated,
       TRY_CAST(fields[list_position(header, 'Year')] AS INTEGER) AS year,
       TRY_CAST(fields[list_position(header, 'Month')] AS INTEGER) AS month
FROM (SELECT lines[1] AS header, unnest(lines[2:]) AS fields FROM files)
