-- uses: sales_lines
SELECT
    category,
    CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key,
    coalesce(lines, 0) AS line_count,
    CAST(coalesce(amount, 0) AS DECIMAL(28, 4)) AS sales,
    CAST(sum(sales) OVER (PARTITION BY category ORDER BY day ROWS 6 PRECEDING) AS DECIMAL(28, 4))
        AS sales_7_days,
    CAST(sum(sales) OVER (PARTITION BY category, year(day) ORDER BY day) AS DECIMAL(28, 4))
        AS sales_year_to_date
FROM (
    SELECT category, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT category, min(order_date) OVER () AS first_day,
                 max(order_date) OVER () AS last_day
          FROM sales_lines)
)
LEFT JOIN (
    SELECT category, order_date AS day, count(*) AS lines, sum(sales) AS amount
    FROM sales_lines GROUP BY ALL
) USING (category, day)
