-- One row per order row and field.
SELECT batch_id, own_order_id AS order_id, column_name, value
FROM (SELECT * EXCLUDE (received_at), order_id AS own_order_id FROM order_rows)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_id, own_order_id))))
