WITH months AS (
    SELECT sk_id_bureau, coalesce(month_status, 'nan') AS status FROM bureau_balance
), levels AS (
    SELECT list(status) AS names FROM (SELECT status FROM months UNION SELECT 'nan')
), credit_shares AS (
    SELECT sk_id_bureau, name, avg((status = name)::INTEGER) AS share
    FROM (SELECT *, unnest((SELECT names FROM levels)) AS name FROM months)
    GROUP BY sk_id_bureau, name
)
SELECT sk_id_curr, 'buro_month_status_' || name || '_mean_mean' AS feature, avg(share) AS share
FROM (SELECT sk_id_bureau, sk_id_curr, unnest((SELECT names FROM levels)) AS name FROM bureau)
LEFT JOIN credit_shares USING (sk_id_bureau, name)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr, name
