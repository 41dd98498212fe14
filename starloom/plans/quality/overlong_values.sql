-- uses: order_fields
SELECT table_name, batch_id, order_id, column_name, CAST(length(value) AS INTEGER) AS value_length
FROM (
    SELECT 'order_rows' AS table_name, * FROM order_fields
    UNION ALL SELECT 'return_rows', batch_id, order_id, 'returned', returned FROM return_rows
    UNION ALL SELECT 'return_rows', batch_id, order_id, 'order_id', order_id FROM return_rows
)
WHERE length(value) > 255
