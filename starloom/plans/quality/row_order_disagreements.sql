-- uses: converted_orders
SELECT batch_id, order_id, product_id, max(row_id) AS text_winner,
       max(row_id_value) AS numeric_winner, count(*) AS row_count
FROM converted_orders ANTI JOIN return_rows USING (batch_id, order_id)
WHERE row_id_value IS NOT NULL
GROUP BY ALL
HAVING arg_max(row_id_value, row_id) <> numeric_winner
