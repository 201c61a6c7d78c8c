WITH nodes AS {basic_nodes}, cells AS {stored_cells}
SELECT
    row_number() OVER (ORDER BY avg(importance) DESC, feature)::INTEGER AS feature_rank,
    feature,
    avg(importance) AS mean_importance,
    stddev_samp(importance) AS err
FROM {split_counts}
GROUP BY feature
QUALIFY feature_rank <= 40
