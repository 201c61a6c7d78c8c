WITH kept AS (
    SELECT sk_id_curr AS id FROM application_train ORDER BY sk_id_curr LIMIT 10000
), months AS (
    SELECT sk_id_curr
    FROM bureau_balance
    JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau) USING (sk_id_bureau)
)
SELECT
    id AS sk_id_curr,
    (SELECT count(*) FROM bureau AS h WHERE h.sk_id_curr = id) AS n_bureau,
    (SELECT count(*) FROM months AS h WHERE h.sk_id_curr = id) AS n_bureau_balance,
    (SELECT count(*) FROM previous_application AS h WHERE h.sk_id_curr = id) AS n_previous,
    (SELECT count(*) FROM pos_cash_balance AS h WHERE h.sk_id_curr = id) AS n_pos_cash,
    (SELECT count(*) FROM installments_payments AS h WHERE h.sk_id_curr = id) AS n_installments,
    (SELECT count(*) FROM credit_card_balance AS h WHERE h.sk_id_curr = id) AS n_credit_card
FROM kept
