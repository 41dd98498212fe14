SELECT category, sub_category, count(DISTINCT o.order_id) AS order_count,
       count(DISTINCT r.order_id) AS returned_orders, returned_orders / order_count AS return_rate
FROM order_rows AS o LEFT JOIN return_rows AS r ON o.order_id = r.order_id
WHERE o.order_id IS NOT NULL
GROUP BY category, sub_category
