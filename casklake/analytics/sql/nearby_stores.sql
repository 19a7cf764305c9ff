-- uses: placed_sales
WITH stores AS (
    SELECT store_number, north, east FROM placed_sales
    WHERE store_number IS NOT NULL AND north IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_number ORDER BY sales_date DESC NULLS LAST, north, east) = 1
), distances AS (
    SELECT a.store_number, b.store_number AS neighbour_number,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(b.north - a.north) / 2), 2)
               + cos(radians(a.north)) * cos(radians(b.north)) * pow(sin(radians(b.east - a.east) / 2), 2)
           ))) AS distance_km
    FROM stores AS a JOIN stores AS b ON b.north BETWEEN a.north - 0.1 AND a.north + 0.1
    WHERE a.store_number <> b.store_number
)
SELECT store_number,
       CAST(row_number() OVER (PARTITION BY store_number ORDER BY distance_km, neighbour_number) AS INTEGER) AS rank,
       neighbour_number, distance_km
FROM distances
WHERE distance_km <= 10
QUALIFY rank <= 3
