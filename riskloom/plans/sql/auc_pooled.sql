WITH scored AS (SELECT unnest([0, fold]) AS curve, target, log_odds AS score FROM {ensemble_score})
SELECT
    coalesce(sum(n_positive) FILTER (WHERE curve > 0), 0)::BIGINT AS n_positive,
    coalesce(sum(n_negative) FILTER (WHERE curve > 0), 0)::BIGINT AS n_negative,
    any_value(auc) FILTER (WHERE curve = 0) AS pooled_auc,
    avg(auc) FILTER (WHERE curve > 0) AS mean_auc,
    stddev_pop(auc) FILTER (WHERE curve > 0) AS std_auc
FROM {curve_aucs}
