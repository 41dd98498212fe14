-- uses: judged_lines
SELECT batch_id, fate, count(*) AS row_count,
       CAST(coalesce(sum(sales_value), 0) AS DECIMAL(28, 4)) AS sales
FROM (
    SELECT batch_id, sales_value, 'returned' AS fate
    FROM converted_orders SEMI JOIN return_rows USING (batch_id, order_id)
    UNION ALL
    SELECT batch_id, sales_value, 'superseded'
    FROM (SELECT * FROM converted_orders ANTI JOIN return_rows USING (batch_id, order_id)
          EXCEPT ALL SELECT * FROM surviving_orders)
    UNION ALL
    SELECT batch_id, sales_value, 'repeated'
    FROM (SELECT * FROM surviving_orders EXCEPT ALL SELECT DISTINCT * FROM surviving_orders)
    UNION ALL
    SELECT batch_id, sales_value, fate FROM judged_lines
)
GROUP BY ALL
