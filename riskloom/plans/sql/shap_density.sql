WITH explained AS {best_model_attributions}, ranking AS (
    SELECT
        row_number() OVER (ORDER BY avg(abs(attribution)) DESC, feature)::INTEGER AS feature_rank,
        feature
    FROM explained
    GROUP BY feature
), binned AS (
    SELECT feature_rank, feature, value, floor(attribution / 0.02 + 0.5)::INTEGER AS bin_no
    FROM explained JOIN ranking USING (feature)
    WHERE feature_rank <= 30
)
SELECT
    feature_rank,
    feature,
    bin_no,
    bin_no * 0.02::DOUBLE AS attribution,
    count(*) AS n_rows,
    count(*) FILTER (WHERE value IS NULL) AS n_missing,
    avg(value) FILTER (WHERE isfinite(value)) AS mean_value
FROM binned
GROUP BY feature_rank, feature, bin_no
