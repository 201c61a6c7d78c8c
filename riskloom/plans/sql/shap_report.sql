SELECT * FROM {shap_ranking} WHERE feature_rank <= 40
