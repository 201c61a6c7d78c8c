WITH nodes AS {basic_nodes}, cells AS {stored_cells}, pairs AS (
    SELECT sk_id_curr, unnest([1, 2, 3, 4, 5]) AS fold FROM application_train WHERE target IS NULL
), means AS (
    SELECT sk_id_curr, feature, sum(attribution) / 5 AS attribution
    FROM {shapley_values}
    GROUP BY sk_id_curr, feature
)
SELECT
    sk_id_curr,
    row_number() OVER (
        PARTITION BY sk_id_curr ORDER BY attribution DESC, feature
    )::INTEGER AS reason_no,
    feature,
    value AS feature_value,
    attribution
FROM means LEFT JOIN cells USING (sk_id_curr, feature)
WHERE attribution > 1e-9
QUALIFY reason_no <= 3
