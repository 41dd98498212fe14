-- uses: converted_orders
SELECT
    batch_id,
    order_id,
    returned_as,
    count(*) AS row_count,
    CAST(coalesce(sum(sales_value), 0) AS DECIMAL(28, 4)) AS sales
FROM (
    SELECT *, lower(rtrim(order_id, ' ')) AS folded
    FROM converted_orders ANTI JOIN return_rows USING (batch_id, order_id)
)
JOIN (
    SELECT batch_id, lower(rtrim(order_id, ' ')) AS folded, min(order_id) AS returned_as
    FROM return_rows
    GROUP BY ALL
) USING (batch_id, folded)
GROUP BY ALL
