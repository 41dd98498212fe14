-- uses: sales_lines
SELECT
    CAST(3 - bit_count(grouping(order_year, region, category)) AS INTEGER) AS depth,
    order_year,
    region,
    category,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    CAST(sum(sales) AS DECIMAL(28, 4)) AS sales,
    CAST(sum(profit) AS DECIMAL(28, 4)) AS profit,
    sum(profit) / nullif(sum(sales), 0) AS margin
FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year FROM sales_lines)
GROUP BY ROLLUP (order_year, region, category)
HAVING count(*) > 0
