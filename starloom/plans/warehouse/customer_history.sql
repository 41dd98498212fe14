-- uses: silver_orders
SELECT
    customer_id,
    CAST(row_number() OVER timeline AS INTEGER) AS version_no,
    customer_name,
    segment,
    batch_id AS from_batch_id,
    lead(batch_id) OVER timeline AS to_batch_id,
    to_batch_id IS NULL AS is_current
FROM (
    SELECT *
    FROM (SELECT DISTINCT batch_id, customer_id, customer_name, segment FROM silver_orders)
    WHERE batch_id IN (
        SELECT batch_id FROM silver_orders GROUP BY batch_id
        HAVING count(DISTINCT customer_id) = count(DISTINCT (customer_id, customer_name, segment))
    )
    QUALIFY [customer_name, segment] IS DISTINCT FROM
            lag([customer_name, segment]) OVER (PARTITION BY customer_id ORDER BY batch_id)
)
WINDOW timeline AS (PARTITION BY customer_id ORDER BY batch_id)
