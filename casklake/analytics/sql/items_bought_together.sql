-- uses: order_items
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS orders, count(DISTINCT order_code) OVER () AS all_orders FROM order_items
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       count(*) * a.all_orders / (a.orders * b.orders) AS lift
FROM held AS a JOIN held AS b ON a.order_code = b.order_code AND a.item < b.item
GROUP BY a.item, b.item, a.orders, b.orders, a.all_orders
HAVING count(*) >= 3
