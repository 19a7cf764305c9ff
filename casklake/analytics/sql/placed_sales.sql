-- uses: cleansed_sales
SELECT * REPLACE (
           CASE WHEN abs(north) <= 90 AND abs(east) <= 180 THEN north END AS north,
           CASE WHEN abs(north) <= 90 AND abs(east) <= 180 THEN east END AS east
       )
FROM (SELECT *, TRY_CAST(latitude AS DOUBLE) AS north, TRY_CAST(longitude AS DOUBLE) AS east FROM cleansed_sales)
