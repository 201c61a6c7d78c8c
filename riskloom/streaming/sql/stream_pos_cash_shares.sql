SELECT
    sk_id_curr,
    coalesce(loan_status, 'nan') AS category,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr) AS share
FROM pos_cash_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr, category
