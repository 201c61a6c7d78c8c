WITH eligible AS (SELECT sk_id_curr FROM {eligible_applications})
SELECT
    block,
    count(DISTINCT sk_id_curr) AS n_rows,
    count(DISTINCT feature)::INTEGER AS n_features,
    count(DISTINCT eligible.sk_id_curr) AS n_matched,
    (SELECT count(*) FROM eligible) - count(DISTINCT eligible.sk_id_curr) AS n_unmatched
FROM {block_cells} LEFT JOIN eligible USING (sk_id_curr)
WHERE block != 'application'
GROUP BY block
