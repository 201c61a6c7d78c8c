WITH nodes AS {basic_nodes}, cells AS {stored_cells}, pairs AS {held_out}, bases AS (
    SELECT fold, sum(mean_leaf) AS base_value
    FROM (
        SELECT fold, sum(leaf_value * cover) / sum(cover) AS mean_leaf
        FROM nodes
        WHERE left_child = -1
        GROUP BY fold, tree
    )
    GROUP BY fold
)
SELECT sk_id_curr, feature, fold, attribution, base_value
FROM {shapley_values} JOIN bases USING (fold)
