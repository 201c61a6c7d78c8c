SELECT sk_id_curr, feature_rank, feature, value AS feature_value, attribution
FROM {best_model_attributions} JOIN {shap_ranking} USING (feature)
WHERE feature_rank <= 5
