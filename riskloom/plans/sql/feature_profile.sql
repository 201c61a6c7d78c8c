SELECT
    feature,
    count(*) FILTER (WHERE value IS NULL) AS n_missing,
    count(*) FILTER (WHERE isinf(value)) AS n_infinite,
    count(*) FILTER (WHERE isfinite(value)) AS n_finite,
    min(value) FILTER (WHERE isfinite(value)) AS min_value,
    max(value) FILTER (WHERE isfinite(value)) AS max_value,
    avg(value) FILTER (WHERE isfinite(value)) AS mean_value
FROM {joined_cells}
WHERE target IS NOT NULL AND feature != 'target'
GROUP BY feature
