-- uses: accepted_members
SELECT
    dimension,
    batch_id,
    natural_key,
    postal_code,
    CASE WHEN previous IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
    CASE WHEN previous IS NOT NULL THEN array_to_string(differing, ',') END AS changed_columns
FROM (
    SELECT
        *,
        [name FOR name IN map_keys(attributes) IF attributes[name] IS DISTINCT FROM previous[name]]
            AS differing
    FROM (
        SELECT *, lag(attributes) OVER timeline AS previous
        FROM accepted_members
        WINDOW timeline AS (PARTITION BY dimension, natural_key, postal_code ORDER BY batch_id)
    )
)
WHERE previous IS NULL OR len(differing) > 0
