-- The best round is the first one that none of the next `patience` rounds beats.
WITH scored AS (
    SELECT [fold, round_no] AS curve, target, score FROM {uncut_scores}
), aucs AS (
    SELECT curve[1] AS fold, curve[2] AS round_no, auc, unnest([100, 300]) AS patience
    FROM {curve_aucs}
    WHERE auc IS NOT NULL
), unbeaten AS (
    SELECT *, max(round_no) OVER ahead AS stopped_round
    FROM aucs
    WINDOW ahead AS (
        PARTITION BY fold, patience ORDER BY round_no
        ROWS BETWEEN CURRENT ROW AND patience FOLLOWING
    )
    QUALIFY auc = max(auc) OVER ahead
)
SELECT fold, patience, round_no AS best_round, auc AS best_auc, stopped_round
FROM unbeaten
QUALIFY round_no = min(round_no) OVER (PARTITION BY fold, patience)
