WITH nodes AS {basic_nodes}, cells AS {stored_cells}, pairs AS {held_out}
SELECT sk_id_curr, target, fold, score AS log_odds, 1 / (1 + exp(-score)) AS probability
FROM {staged_scores}
WHERE is_last
