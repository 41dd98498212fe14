SELECT
    batch_id,
    count(*) AS members,
    count(*) FILTER (postal_code IS NULL) AS null_postal_codes,
    count(DISTINCT city) FILTER (with_name > 1) AS city_clashes,
    count(DISTINCT (city, postal_code)) FILTER (with_key > 1) AS key_clashes,
    null_postal_codes = 0 AND key_clashes = 0 AS migrated
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY batch_id, city) AS with_name,
           count(postal_code) OVER (PARTITION BY batch_id, city, postal_code) AS with_key
    FROM (SELECT DISTINCT batch_id, city, postal_code, country, state, region
          FROM order_rows WHERE city IS NOT NULL AND country IS NOT NULL)
)
GROUP BY batch_id
