WITH nodes AS (FROM model_nodes WHERE model_set = 'full'), cells AS {joined_cells}, pairs AS (
    SELECT sk_id_curr, target, unnest([1, 2, 3, 4, 5]) AS fold
    FROM {eligible_applications}
    WHERE target IS NULL
)
SELECT sk_id_curr, avg(p) AS probability, min(p) AS min_probability, max(p) AS max_probability
FROM (SELECT sk_id_curr, 1 / (1 + exp(-score)) AS p FROM {staged_scores} WHERE is_last)
GROUP BY sk_id_curr
