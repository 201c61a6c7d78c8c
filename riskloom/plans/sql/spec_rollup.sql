SELECT
    sk_id_prev,
    min(amt_payment)::DOUBLE AS loan_amt_payment_min,
    max(amt_payment)::DOUBLE AS loan_amt_payment_max,
    avg(amt_payment) AS loan_amt_payment_mean,
    median(amt_payment) AS loan_amt_payment_median,
    coalesce(sum(amt_payment), 0)::DOUBLE AS loan_amt_payment_sum,
    var_samp(amt_payment) AS loan_amt_payment_var,
    count(*) AS loan_amt_payment_size,
    count(DISTINCT num_instalment_version) AS loan_num_instalment_version_nunique,
    min(days_entry_payment)::DOUBLE AS loan_days_entry_payment_min,
    max(days_entry_payment)::DOUBLE AS loan_days_entry_payment_max
FROM {clean_payments}
GROUP BY sk_id_prev
