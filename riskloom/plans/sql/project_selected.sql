WITH selected AS (
    SELECT * FROM {shap_ranking} QUALIFY feature_rank <= greatest(1, count(*) OVER () // 10)
)
SELECT sk_id_curr, feature_rank, feature, target, value AS feature_value
FROM {stored_cells} JOIN selected USING (feature)
WHERE target IS NOT NULL
