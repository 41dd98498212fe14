-- uses: order_fields
SELECT
    batch_id,
    column_name,
    count(*) AS row_count,
    count(value) AS filled,
    count(DISTINCT value) AS distinct_values,
    CAST(max(length(value)) AS INTEGER) AS max_length,
    CASE filled
        WHEN 0 THEN 'empty'
        WHEN count(*) FILTER (regexp_full_match(value, ' *[+-]?\d{1,18} *')) THEN 'whole'
        WHEN count(try_cast(replace(trim(value), ',', '.') AS DECIMAL(18, 4)))
             FILTER (regexp_full_match(value, ' *[+-]?(\d+[.,]?\d*|[.,]\d+) *')) THEN 'decimal'
        WHEN count(try_strptime(value, '%d/%m/%Y'))
             FILTER (regexp_full_match(value, '\d\d?/\d\d?/\d{4}') AND NOT ends_with(value, '0000'))
             THEN 'date'
        ELSE 'text'
    END AS inferred_type
FROM order_fields
GROUP BY batch_id, column_name
