SELECT
    feature_rank,
    feature,
    IF(feature_value IS NULL, 0, n_lower * 20 // n_values + 1)::INTEGER AS bin_no,
    min(feature_value) AS value_from,
    max(feature_value) AS value_to,
    count(*) AS n_rows,
    avg(attribution) AS mean_attribution,
    min(attribution) AS min_attribution,
    max(attribution) AS max_attribution
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY feature_value NULLS LAST) - 1 AS n_lower,
        count(feature_value) OVER (PARTITION BY feature) AS n_values
    FROM {shap_dependence}
)
GROUP BY feature_rank, feature, bin_no
