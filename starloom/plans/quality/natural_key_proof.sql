-- uses: surviving_orders
SELECT batch_id, attribute, count(*) AS key_count, count(*) FILTER (value_count > 1) AS violations,
       violations = 0 AS holds
FROM (
    SELECT
        batch_id,
        attribute,
        CASE WHEN attribute IN ('state', 'country', 'region') THEN [city, postal_code]
             WHEN attribute IN ('customer_name', 'segment') THEN [customer_id]
             ELSE [product_id] END AS natural_key,
        count(DISTINCT value) AS value_count
    FROM surviving_orders UNPIVOT INCLUDE NULLS (
        value FOR attribute IN (state, country, region, customer_name, segment, category, sub_category)
    )
    GROUP BY ALL
)
GROUP BY batch_id, attribute
