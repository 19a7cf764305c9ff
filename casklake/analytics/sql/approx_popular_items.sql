SELECT description, CAST(sum(bottles_sold) AS BIGINT) AS bottles_estimate,
       CAST(sum(sum(bottles_sold)) OVER () AS BIGINT) AS all_bottles
FROM staging_sales
WHERE description IS NOT NULL AND bottles_sold > 0
GROUP BY description
QUALIFY 200 * bottles_estimate >= all_bottles
