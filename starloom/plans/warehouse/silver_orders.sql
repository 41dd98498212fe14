-- The typed survivors of the batches in which no survivor breaks a rule.
-- uses: surviving_orders
SELECT
    batch_id, row_id_value AS row_id, order_id, order_date_value AS order_date,
    ship_date_value AS ship_date, ship_mode, customer_id, customer_name, segment, country, city,
    state, postal_code, region, product_id, category, sub_category, product_name,
    sales_value AS sales, quantity_value AS quantity, discount_value AS discount,
    profit_value AS profit
FROM surviving_orders
WHERE batch_id IN (
    SELECT batch_id
    FROM surviving_orders
    GROUP BY batch_id
    HAVING count(DISTINCT row_id_value) = count(*)
       AND count(DISTINCT (order_id, product_id)) = count(*)
       AND NOT bool_or(too_long)
       AND least(count(order_id), count(product_id), count(customer_id), count(customer_name),
                 count(order_date_value), count(ship_date_value), count(sales_value),
                 count(quantity_value), count(discount_value), count(profit_value)) = count(*)
)
