-- Every order row with its fields as text, what they convert to, and whether any is too long.
SELECT
    * EXCLUDE (received_at),
    CASE WHEN regexp_full_match(row_id, ' *[+-]?\d{1,18} *')
         THEN CAST(trim(row_id) AS BIGINT) END AS row_id_value,
    CASE WHEN regexp_full_match(COLUMNS('^(order|ship)_date$'), '\d\d?/\d\d?/\d{4}')
              AND NOT ends_with(COLUMNS('^(order|ship)_date$'), '0000')
         THEN CAST(try_strptime(COLUMNS('^(order|ship)_date$'), '%d/%m/%Y') AS DATE)
         END AS "\0_value",
    CASE WHEN regexp_full_match(
                  COLUMNS('^(sales|quantity|discount|profit)$'), ' *[+-]?(\d+[.,]?\d*|[.,]\d+) *')
         THEN try_cast(
                  replace(trim(COLUMNS('^(sales|quantity|discount|profit)$')), ',', '.')
                  AS DECIMAL(18, 4))
         END AS "\0_value",
    coalesce(
        list_max([length(field) FOR field IN [*COLUMNS(* EXCLUDE (batch_id, received_at))]]) > 255,
        false
    ) AS too_long
FROM order_rows
