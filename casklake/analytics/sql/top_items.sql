-- uses: fact_sales, dim_items
SELECT CAST(row_number() OVER (ORDER BY sum(bottles_sold) DESC NULLS LAST, description NULLS LAST) AS INTEGER) AS rank,
       description, CAST(sum(bottles_sold) AS BIGINT) AS total_bottles_sold
FROM fact_sales LEFT JOIN dim_items USING (item_number)
GROUP BY description
QUALIFY rank <= 5
