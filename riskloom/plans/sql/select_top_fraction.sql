WITH nodes AS (FROM model_nodes WHERE model_set = 'full'),
cells AS (FROM {joined_cells} WHERE feature != 'target'),
pairs AS (FROM {held_out} SEMI JOIN {eligible_applications} USING (sk_id_curr))
SELECT
    feature,
    row_number() OVER (ORDER BY avg(shap_values) DESC, feature)::INTEGER AS feature_rank,
    avg(shap_values) AS mean_shap,
    feature_rank <= greatest(1, count(*) OVER () // 10) AS selected,
    feature ILIKE '%new%' AS engineered
FROM {importances}
GROUP BY feature
