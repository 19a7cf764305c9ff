-- uses: order_items
WITH RECURSIVE grown AS (
    SELECT order_code, [item] AS items, count(DISTINCT order_code) OVER () AS all_orders FROM order_items
    UNION ALL
    SELECT grown.order_code, list_append(items, item), all_orders
    FROM grown JOIN order_items ON order_items.order_code = grown.order_code AND item > items[-1]
    WHERE len(items) < 4
    QUALIFY count(*) OVER (PARTITION BY items, item) >= greatest(5, all_orders / 500)
)
SELECT items AS item_numbers, CAST(len(items) AS INTEGER) AS set_size, count(*) AS order_count,
       count(*) / all_orders AS support
FROM grown
WHERE len(items) > 1
GROUP BY items, all_orders
