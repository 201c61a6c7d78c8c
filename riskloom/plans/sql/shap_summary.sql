SELECT
    row_number() OVER (ORDER BY avg(abs(attribution)) DESC, feature)::INTEGER AS feature_rank,
    feature,
    fold AS model_fold,
    avg(abs(attribution)) AS mean_abs,
    min(attribution) AS shap_min,
    median(attribution) AS shap_median,
    max(attribution) AS shap_max,
    quantile_cont(value, 0.05) AS value_p05,
    quantile_cont(value, 0.95) AS value_p95
FROM {best_model_attributions}
GROUP BY feature, fold
QUALIFY feature_rank <= 30
