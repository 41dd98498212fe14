-- uses: sales_lines
SELECT
    cohort_month,
    CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    CAST(sum(sales) AS DECIMAL(28, 4)) AS sales
FROM sales_lines
JOIN (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
          FROM sales_lines GROUP BY customer_id)
) USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
