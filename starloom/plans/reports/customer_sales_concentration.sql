-- uses: sales_lines
SELECT
    *,
    row_number() OVER ranking AS sales_rank,
    CAST(sum(sales) OVER ranking AS DECIMAL(28, 4)) AS running_sales,
    running_sales / nullif(sum(sales) OVER (), 0) AS running_share
FROM (
    SELECT customer_id, count(DISTINCT order_id) AS order_count,
           CAST(sum(sales) AS DECIMAL(28, 4)) AS sales, CAST(sum(profit) AS DECIMAL(28, 4)) AS profit
    FROM sales_lines GROUP BY customer_id
)
WINDOW ranking AS (ORDER BY sales DESC, customer_id)
