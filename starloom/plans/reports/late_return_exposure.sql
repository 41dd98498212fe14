-- uses: sales_lines
SELECT batch_id, return_batch_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       CAST(sum(sales) AS DECIMAL(28, 4)) AS sales, CAST(sum(profit) AS DECIMAL(28, 4)) AS profit
FROM (
    SELECT *, (SELECT min(r.batch_id) FROM return_rows AS r
               WHERE r.order_id = line.order_id AND r.batch_id > line.batch_id) AS return_batch_id
    FROM sales_lines AS line
)
WHERE return_batch_id IS NOT NULL
GROUP BY ALL
