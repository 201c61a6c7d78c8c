-- Shapley values of the caller's `nodes` for its `pairs` of applicant and fold, on its `cells`.
-- Every subset of the features on a leaf's path is enumerated, as a bit mask.
WITH RECURSIVE edges AS (
    SELECT
        parent.*,
        child.node AS child,
        child.node = parent.left_child AS went_left,
        child.cover / parent.cover AS share
    FROM (SELECT *, unnest([left_child, right_child]) AS below FROM nodes) AS parent
    JOIN nodes AS child
        ON child.fold = parent.fold AND child.tree = parent.tree AND child.node = below
), climb AS (
    SELECT fold, tree, node AS leaf, leaf_value AS worth, node AS child
    FROM nodes
    WHERE left_child = -1
    UNION ALL
    SELECT fold, tree, leaf, worth, node FROM climb JOIN edges USING (fold, tree, child)
), steps AS (
    SELECT *, 1 << (dense_rank() OVER (PARTITION BY fold, tree, leaf ORDER BY feature) - 1) AS flag
    FROM climb JOIN edges USING (fold, tree, child)
), players AS (
    SELECT
        fold, tree, leaf, worth, feature, flag,
        product(share) AS share,
        count(*) OVER (PARTITION BY fold, tree, leaf) AS n
    FROM steps
    GROUP BY fold, tree, leaf, worth, feature, flag
), visits AS (
    SELECT
        sk_id_curr, fold, tree, leaf,
        bit_or(IF(coalesce(value <= threshold, missing_left) = went_left, 0, flag)) AS strays
    FROM pairs JOIN steps USING (fold) LEFT JOIN cells USING (sk_id_curr, feature)
    GROUP BY ALL
), subsets AS (
    SELECT
        fold, tree, leaf, strays, known,
        IF(known & strays = 0, any_value(worth) * product(IF(known & flag = 0, share, 1)), 0)
            AS payoff
    FROM (SELECT *, unnest(range(1 << n)) AS known FROM players)
    JOIN (SELECT DISTINCT fold, tree, leaf, strays FROM visits) USING (fold, tree, leaf)
    GROUP BY fold, tree, leaf, strays, known
), parts AS (
    SELECT
        fold, tree, leaf, strays, feature,
        sum(payoff * direction * gamma(others + 1) * gamma(n - others) / gamma(n + 1)) AS part
    FROM (
        SELECT *, IF(known & flag = 0, -1, 1) AS direction, bit_count(known | flag) - 1 AS others
        FROM subsets JOIN players USING (fold, tree, leaf)
    )
    GROUP BY ALL
)
SELECT sk_id_curr, fold, feature, sum(part) AS attribution
FROM visits JOIN parts USING (fold, tree, leaf, strays)
GROUP BY ALL
