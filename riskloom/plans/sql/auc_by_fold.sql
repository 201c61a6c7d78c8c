WITH scored AS (SELECT fold AS curve, target, log_odds AS score FROM {ensemble_score})
SELECT
    fold,
    coalesce(n_positive, 0) AS n_positive,
    coalesce(n_negative, 0) AS n_negative,
    auc,
    auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, fold) = 1 AS is_best
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS fold) LEFT JOIN {curve_aucs} ON curve = fold
