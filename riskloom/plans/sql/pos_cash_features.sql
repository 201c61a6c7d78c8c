SELECT
    sk_id_curr,
    max(months_balance)::DOUBLE AS pos_months_balance_max,
    avg(months_balance) AS pos_months_balance_mean,
    count(*) AS pos_months_balance_size,
    max(sk_dpd)::DOUBLE AS pos_sk_dpd_max,
    avg(sk_dpd) AS pos_sk_dpd_mean,
    max(sk_dpd_def)::DOUBLE AS pos_sk_dpd_def_max,
    avg(sk_dpd_def) AS pos_sk_dpd_def_mean,
    count(*) AS pos_count
FROM pos_cash_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
