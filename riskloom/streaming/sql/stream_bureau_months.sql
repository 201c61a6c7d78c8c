SELECT
    sk_id_curr,
    min(months_balance_min)::DOUBLE AS buro_months_balance_min_min,
    max(months_balance_max)::DOUBLE AS buro_months_balance_max_max,
    avg(months_balance_size) AS buro_months_balance_size_mean,
    sum(months_balance_size)::DOUBLE AS buro_months_balance_size_sum
FROM bureau JOIN {credit_months} USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
