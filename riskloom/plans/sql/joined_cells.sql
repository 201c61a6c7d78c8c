-- Every cell of the joined blocks but the key, for all eligible applicants.
WITH cells AS {block_cells}, wanted AS (
    SELECT sk_id_curr, target, unnest((SELECT list(DISTINCT feature) FROM cells)) AS feature
    FROM {eligible_applications}
)
SELECT sk_id_curr, target, feature, value FROM wanted LEFT JOIN cells USING (sk_id_curr, feature)
