WITH nodes AS {basic_nodes}, cells AS {stored_cells}, pairs AS (
    SELECT sk_id_curr, target, fold AS own_fold, unnest([1, 2, 3, 4, 5]) AS fold FROM {held_out}
), scored AS (
    SELECT [fold, round_no, (fold = own_fold)::INTEGER] AS curve, target, score
    FROM {staged_scores} JOIN pairs USING (sk_id_curr, target, fold)
), aucs AS {curve_aucs}
SELECT fold, tree AS round_no, training.auc AS train_auc, validation.auc AS valid_auc
FROM nodes
LEFT JOIN aucs AS training ON training.curve = [fold, tree, 0]
LEFT JOIN aucs AS validation ON validation.curve = [fold, tree, 1]
WHERE node = 0
