WITH scored AS (
    SELECT unnest([0, fold]) AS curve, target, log_odds AS score FROM {ensemble_score}
), points AS (
    SELECT DISTINCT
        curve,
        score AS threshold,
        count(*) FILTER (WHERE target != 1) OVER at_least AS fp,
        count(*) FILTER (WHERE target = 1) OVER at_least AS tp
    FROM scored
    WINDOW at_least AS (PARTITION BY curve ORDER BY score DESC)
), kept AS (
    SELECT *
    FROM points
    WINDOW along AS (PARTITION BY curve ORDER BY threshold DESC)
    QUALIFY (
        lag(fp) OVER along + lead(fp) OVER along = 2 * fp
        AND lag(tp) OVER along + lead(tp) OVER along = 2 * tp
    ) IS NOT TRUE
    UNION ALL
    SELECT DISTINCT curve, NULL, 0, 0 FROM points
)
SELECT
    curve AS fold,
    row_number() OVER (PARTITION BY curve ORDER BY fp + tp) - 1 AS point_no,
    threshold,
    fp AS false_positives,
    tp AS true_positives,
    fp / n_negative AS fpr,
    tp / n_positive AS tpr,
    auc
FROM kept JOIN {curve_aucs} USING (curve)
WHERE auc IS NOT NULL
