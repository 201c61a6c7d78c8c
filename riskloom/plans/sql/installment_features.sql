SELECT
    sk_id_curr,
    count(DISTINCT num_instalment_version) AS instal_num_instalment_version_nunique,
    max(dpd)::DOUBLE AS instal_dpd_max,
    avg(dpd) AS instal_dpd_mean,
    coalesce(sum(dpd), 0)::DOUBLE AS instal_dpd_sum,
    max(dbd)::DOUBLE AS instal_dbd_max,
    avg(dbd) AS instal_dbd_mean,
    coalesce(sum(dbd), 0)::DOUBLE AS instal_dbd_sum,
    IF(isnan(avg(payment_perc)), NULL, avg(payment_perc)) AS instal_payment_perc_mean,
    CASE WHEN NOT bool_or(isinf(payment_perc))
        THEN var_samp(payment_perc) FILTER (WHERE isfinite(payment_perc))
    END AS instal_payment_perc_var,
    avg(payment_diff) AS instal_payment_diff_mean,
    var_samp(payment_diff) AS instal_payment_diff_var,
    max(amt_instalment)::DOUBLE AS instal_amt_instalment_max,
    avg(amt_instalment) AS instal_amt_instalment_mean,
    coalesce(sum(amt_instalment), 0)::DOUBLE AS instal_amt_instalment_sum,
    min(amt_payment)::DOUBLE AS instal_amt_payment_min,
    max(amt_payment)::DOUBLE AS instal_amt_payment_max,
    avg(amt_payment) AS instal_amt_payment_mean,
    coalesce(sum(amt_payment), 0)::DOUBLE AS instal_amt_payment_sum,
    max(days_entry_payment)::DOUBLE AS instal_days_entry_payment_max,
    avg(days_entry_payment) AS instal_days_entry_payment_mean,
    coalesce(sum(days_entry_payment), 0)::DOUBLE AS instal_days_entry_payment_sum,
    count(*) AS instal_count
FROM {clean_payments}
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
