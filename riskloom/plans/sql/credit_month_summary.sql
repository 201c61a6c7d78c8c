SELECT sk_id_bureau, sk_id_curr, months_balance_min, months_balance_max, months_balance_size
FROM bureau LEFT JOIN {credit_months} USING (sk_id_bureau)
