-- uses: sales_lines
SELECT
    CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    ship_mode,
    count(*) AS line_count,
    count(*) FILTER (delay < 0) AS shipped_before_order,
    count(*) FILTER (date_diff('month', order_date, ship_date) > 0) AS shipped_in_later_month,
    avg(delay) AS mean_days,
    list(delay ORDER BY delay)[(line_count * 50 + 99) // 100] AS median_days,
    list(delay ORDER BY delay)[(line_count * 90 + 99) // 100] AS p90_days,
    max(delay) AS max_days
FROM (SELECT *, CAST(ship_date - order_date AS INTEGER) AS delay FROM sales_lines)
GROUP BY order_month, ship_mode
