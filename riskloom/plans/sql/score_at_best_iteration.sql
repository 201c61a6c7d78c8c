SELECT sk_id_curr, fold, round_no AS best_round, 1 / (1 + exp(-score)) AS probability
FROM {uncut_scores} LEFT JOIN (FROM {best_iteration} WHERE patience = 300) AS stops USING (fold)
WHERE round_no = coalesce(stops.best_round, 1)
