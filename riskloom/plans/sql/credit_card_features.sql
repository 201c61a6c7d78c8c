SELECT
    sk_id_curr,
    max(months_balance)::DOUBLE AS cc_months_balance_max,
    avg(months_balance) AS cc_months_balance_mean,
    coalesce(sum(months_balance), 0)::DOUBLE AS cc_months_balance_sum,
    var_samp(months_balance) AS cc_months_balance_var,
    max(amt_balance)::DOUBLE AS cc_amt_balance_max,
    avg(amt_balance) AS cc_amt_balance_mean,
    coalesce(sum(amt_balance), 0)::DOUBLE AS cc_amt_balance_sum,
    var_samp(amt_balance) AS cc_amt_balance_var,
    max(amt_limit)::DOUBLE AS cc_amt_limit_max,
    avg(amt_limit) AS cc_amt_limit_mean,
    coalesce(sum(amt_limit), 0)::DOUBLE AS cc_amt_limit_sum,
    var_samp(amt_limit) AS cc_amt_limit_var,
    max(amt_drawings)::DOUBLE AS cc_amt_drawings_max,
    avg(amt_drawings) AS cc_amt_drawings_mean,
    coalesce(sum(amt_drawings), 0)::DOUBLE AS cc_amt_drawings_sum,
    var_samp(amt_drawings) AS cc_amt_drawings_var,
    max(cnt_drawings)::DOUBLE AS cc_cnt_drawings_max,
    avg(cnt_drawings) AS cc_cnt_drawings_mean,
    coalesce(sum(cnt_drawings), 0)::DOUBLE AS cc_cnt_drawings_sum,
    var_samp(cnt_drawings) AS cc_cnt_drawings_var,
    max(amt_paid)::DOUBLE AS cc_amt_paid_max,
    avg(amt_paid) AS cc_amt_paid_mean,
    coalesce(sum(amt_paid), 0)::DOUBLE AS cc_amt_paid_sum,
    var_samp(amt_paid) AS cc_amt_paid_var,
    max(sk_dpd)::DOUBLE AS cc_sk_dpd_max,
    avg(sk_dpd) AS cc_sk_dpd_mean,
    coalesce(sum(sk_dpd), 0)::DOUBLE AS cc_sk_dpd_sum,
    var_samp(sk_dpd) AS cc_sk_dpd_var,
    count(*) AS cc_count
FROM (
    SELECT * REPLACE (
        IF(isnan(amt_balance), NULL, amt_balance) AS amt_balance,
        IF(isnan(amt_limit), NULL, amt_limit) AS amt_limit,
        IF(isnan(amt_drawings), NULL, amt_drawings) AS amt_drawings,
        IF(isnan(amt_paid), NULL, amt_paid) AS amt_paid
    )
    FROM credit_card_balance
)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
