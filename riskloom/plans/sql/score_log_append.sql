WITH pairs AS (
    SELECT * FROM {held_out} SEMI JOIN {eligible_applications} USING (sk_id_curr)
), basic_scores AS (
    WITH nodes AS {basic_nodes}, cells AS {stored_cells}
    SELECT 'basic' || fold AS curve, target, score FROM {staged_scores} WHERE is_last
), full_scores AS (
    WITH nodes AS (FROM model_nodes WHERE model_set = 'full'), cells AS {joined_cells}
    SELECT 'full' || fold AS curve, target, score FROM {staged_scores} WHERE is_last
), scored AS (
    FROM basic_scores UNION ALL FROM full_scores
), model_sets AS (
    SELECT
        model_set,
        count(DISTINCT feature)::INTEGER AS n_features,
        count(DISTINCT feature) FILTER (WHERE feature ILIKE '%new%')::INTEGER AS n_engineered
    FROM model_nodes
    WHERE model_set IN ('basic', 'full') AND left_child != -1
    GROUP BY model_set
)
SELECT
    model_set, fold, auc, avg(auc) OVER (PARTITION BY model_set) AS mean_auc,
    n_features, n_engineered
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM model_sets)
LEFT JOIN {curve_aucs} ON curve = model_set || fold
