SELECT product_id, batch_id, category, sub_category, product_name
FROM order_rows
WHERE list_count([product_id, category, sub_category, product_name]) = 4
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY batch_id DESC, product_name DESC, category DESC, sub_category DESC
) = 1
