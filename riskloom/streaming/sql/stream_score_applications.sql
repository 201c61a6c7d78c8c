WITH nodes AS {basic_nodes}, cells AS {stored_cells}, pairs AS (
    SELECT sk_id_curr, target, unnest([1, 2, 3, 4, 5]) AS fold FROM application_train
)
SELECT sk_id_curr, avg(1 / (1 + exp(-score))) AS probability
FROM {staged_scores}
WHERE is_last
GROUP BY sk_id_curr
