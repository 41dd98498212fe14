-- Each id with the least id that chains of shared names can reach.
WITH RECURSIVE named AS (
    SELECT DISTINCT product_id, product_name FROM order_rows WHERE product_id IS NOT NULL
),
reachable AS (
    SELECT product_id, product_id AS other_id FROM named
    UNION
    SELECT reachable.product_id, next.product_id
    FROM reachable
    JOIN named AS last ON last.product_id = reachable.other_id
    JOIN named AS next ON next.product_name = last.product_name
),
members AS (
    SELECT product_id, min(other_id) AS group_id FROM reachable GROUP BY product_id
)
SELECT product_id, group_id, group_size, name_count
FROM members
JOIN (
    SELECT
        group_id,
        count(DISTINCT product_id) AS group_size,
        count(DISTINCT product_name) AS name_count
    FROM members JOIN named USING (product_id)
    GROUP BY group_id
) USING (group_id)
