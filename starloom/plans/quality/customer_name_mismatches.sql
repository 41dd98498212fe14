-- uses: customer_history
SELECT customer_id, silver.customer_name AS silver_name, gold.customer_name AS gold_name,
       count(*) AS row_count, max(batch_id) AS last_batch_id,
       regexp_matches(silver_name || gold_name, '[^\x00-\x7f]') AS non_ascii
FROM silver_orders AS silver JOIN customer_history AS gold USING (customer_id)
WHERE is_current AND silver.customer_name <> gold.customer_name
GROUP BY customer_id, silver_name, gold_name
