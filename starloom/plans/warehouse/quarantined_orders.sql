-- The rows that the tolerant load sets aside, without their reasons.
-- uses: judged_lines
SELECT
    batch_id, row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
    segment, country, city, state, postal_code, region, product_id, category, sub_category,
    product_name, sales, quantity, discount, profit
FROM judged_lines
WHERE fate IN ('tied', 'invalid')
