-- The typed rows that the tolerant load keeps.
-- uses: judged_lines
SELECT
    batch_id, row_id_value AS row_id, order_id, order_date_value AS order_date,
    ship_date_value AS ship_date, ship_mode, customer_id, customer_name, segment, country, city,
    state, postal_code, region, product_id, category, sub_category, product_name,
    sales_value AS sales, quantity_value AS quantity, discount_value AS discount,
    profit_value AS profit
FROM judged_lines
WHERE fate = 'loaded'
