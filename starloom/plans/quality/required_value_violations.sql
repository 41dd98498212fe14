-- uses: surviving_orders
SELECT
    batch_id,
    column_name,
    if(column_name IN ('country', 'city', 'postal_code', 'category', 'sub_category', 'product_name'),
       'gold', 'silver') AS layer,
    count(*) AS row_count,
    count(*) - count(value) AS null_count
FROM surviving_orders UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (
        row_id, order_id, order_date, ship_date, customer_id, customer_name, product_id, sales,
        quantity, discount, profit, country, city, postal_code, category, sub_category, product_name
    )
)
GROUP BY ALL
