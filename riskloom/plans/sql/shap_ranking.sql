-- All stored features by their mean absolute held-out attribution over the folds.
SELECT
    row_number() OVER (ORDER BY avg(shap_values) DESC, feature)::INTEGER AS feature_rank,
    feature,
    avg(shap_values) AS mean_shap,
    stddev_samp(shap_values) AS err
FROM {fold_importance}
GROUP BY feature
