-- The AUC of each `curve` in the caller's table `scored`, from the positives' mid-ranks.
SELECT
    curve,
    count(*) FILTER (WHERE target = 1) AS n_positive,
    count(*) FILTER (WHERE target != 1) AS n_negative,
    (sum(mid_rank) FILTER (WHERE target = 1) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY curve ORDER BY score)
            + (count(*) OVER (PARTITION BY curve, score) - 1) / 2 AS mid_rank
    FROM scored
)
GROUP BY curve
