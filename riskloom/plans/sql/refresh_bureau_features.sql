WITH months AS (
    SELECT sk_id_bureau, epoch_us(received_at) < epoch_us(TIMESTAMP '2024-12-01') AS early
    FROM bureau_balance
), notes AS (
    SELECT
        sk_id_curr,
        count(*) FILTER (WHERE NOT early) > 0 AS refreshed,
        count(*) FILTER (WHERE early) AS months_before
    FROM bureau LEFT JOIN months USING (sk_id_bureau)
    GROUP BY sk_id_curr
)
SELECT sk_id_curr, segment, refreshed, months_before, block.* EXCLUDE (sk_id_curr, segment)
FROM {bureau_features} AS block JOIN notes USING (sk_id_curr)
