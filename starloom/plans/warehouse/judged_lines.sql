-- Each distinct surviving row with what the tolerant load does with it.
-- uses: surviving_orders
SELECT
    *,
    CASE WHEN tied THEN 'tied'
         WHEN NOT valid THEN 'invalid'
         WHEN batch_id > min(batch_id) FILTER (valid AND NOT tied)
                         OVER (PARTITION BY order_id, product_id) THEN 'replayed'
         ELSE 'loaded' END AS fate
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY batch_id, order_id, product_id) > 1 AS tied,
        (NOT too_long
         AND year(order_date_value) BETWEEN 2000 AND 2050
         AND year(ship_date_value) BETWEEN 2000 AND 2050
         AND row_id_value IS NOT NULL
         AND list_count([sales_value, quantity_value, discount_value, profit_value]) = 4
         AND list_count([order_id, customer_id, customer_name, country, city, postal_code,
                         product_id, category, sub_category, product_name]) = 10) IS TRUE AS valid
    FROM (SELECT DISTINCT * FROM surviving_orders)
)
