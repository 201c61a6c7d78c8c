-- Value and attribution of every stored feature and labelled applicant under the best fold's model.
WITH nodes AS {basic_nodes}, cells AS {stored_cells}, pairs AS (
    SELECT
        sk_id_curr,
        (SELECT fold FROM {auc_by_fold} ORDER BY is_best DESC, fold LIMIT 1) AS fold
    FROM application_train
    WHERE target IS NOT NULL
)
SELECT sk_id_curr, fold, feature, value, coalesce(attribution, 0) AS attribution
FROM pairs
JOIN cells USING (sk_id_curr)
LEFT JOIN {shapley_values} USING (sk_id_curr, fold, feature)
