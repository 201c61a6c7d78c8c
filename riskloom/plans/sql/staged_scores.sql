-- Walks every tree of the caller's `nodes` for its `pairs` of applicant and fold, on its `cells`.
-- Gives the log-odds after each round.
WITH RECURSIVE walk AS (
    SELECT sk_id_curr, target, fold, tree, node FROM pairs JOIN nodes USING (fold) WHERE node = 0
    UNION ALL
    SELECT
        sk_id_curr,
        walk.target,
        fold,
        tree,
        IF(coalesce(value <= threshold, missing_left), left_child, right_child)
    FROM walk JOIN nodes USING (fold, tree, node) LEFT JOIN cells USING (sk_id_curr, feature)
    WHERE left_child != -1
)
SELECT
    sk_id_curr,
    target,
    fold,
    tree AS round_no,
    sum(leaf_value) OVER (PARTITION BY sk_id_curr, fold ORDER BY tree) AS score,
    tree = max(tree) OVER (PARTITION BY fold) AS is_last
FROM walk JOIN nodes USING (fold, tree, node)
WHERE left_child = -1
