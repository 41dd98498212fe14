-- uses: converted_orders
SELECT batch_id, row_id, order_id, product_id, column_name, raw_value
FROM (
    SELECT
        *,
        unnest(['row_id', 'order_date', 'ship_date', 'sales', 'quantity', 'discount', 'profit'])
            AS column_name,
        unnest([row_id, order_date, ship_date, sales, quantity, discount, profit]) AS raw_value,
        unnest([row_id_value IS NULL, order_date_value IS NULL, ship_date_value IS NULL,
                sales_value IS NULL, quantity_value IS NULL, discount_value IS NULL,
                profit_value IS NULL]) AS no_value
    FROM converted_orders
)
WHERE raw_value IS NOT NULL AND no_value
