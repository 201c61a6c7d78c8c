-- The span and length of each credit's monthly history.
SELECT
    sk_id_bureau,
    min(months_balance) AS months_balance_min,
    max(months_balance) AS months_balance_max,
    count(*) AS months_balance_size
FROM bureau_balance
GROUP BY sk_id_bureau
