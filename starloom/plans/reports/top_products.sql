-- uses: sales_lines
SELECT
    order_year,
    category,
    CAST(row_number() OVER (peers ORDER BY sales DESC, product_id) AS INTEGER) AS sales_rank,
    product_id,
    product_name,
    sales,
    profit,
    sales / nullif(sum(sales) OVER peers, 0) AS sales_share
FROM (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_id,
           CAST(sum(sales) AS DECIMAL(28, 4)) AS sales, CAST(sum(profit) AS DECIMAL(28, 4)) AS profit
    FROM sales_lines GROUP BY ALL
)
JOIN (
    SELECT product_id,
           last(category ORDER BY batch_id, row_id, order_id) AS category,
           last(product_name ORDER BY batch_id, product_name) AS product_name
    FROM sales_lines GROUP BY product_id
) USING (product_id)
WINDOW peers AS (PARTITION BY order_year, category)
QUALIFY sales_rank <= 10
