-- Held-out log-odds after every round of the long saved models.
WITH nodes AS (FROM model_nodes WHERE model_set = 'uncut'),
cells AS {stored_cells},
pairs AS {held_out}
SELECT * FROM {staged_scores}
