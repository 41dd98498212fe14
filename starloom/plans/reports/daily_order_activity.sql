-- uses: sales_lines
SELECT
    CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key,
    date,
    CAST(day(date) AS INTEGER) AS day,
    CAST(month(date) AS INTEGER) AS month,
    CAST(year(date) AS INTEGER) AS year,
    (SELECT count(*) FROM sales_lines WHERE order_date = date) AS lines_ordered,
    (SELECT count(*) FROM sales_lines WHERE ship_date = date) AS lines_shipped
FROM (
    SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date
    FROM (
        SELECT min(least(order_date, ship_date)) AS first_day,
               max(greatest(order_date, ship_date)) AS last_day
        FROM sales_lines
    )
)
