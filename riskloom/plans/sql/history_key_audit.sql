WITH applicants AS (SELECT sk_id_curr FROM application_train),
credits AS (SELECT sk_id_bureau FROM bureau),
links (table_name, link, has_parent, copies) AS (
    SELECT 'bureau', sk_id_curr, sk_id_curr IN (FROM applicants), copies
    FROM (SELECT *, count(*) AS copies FROM bureau GROUP BY ALL)
    UNION ALL
    SELECT 'bureau_balance', sk_id_bureau, sk_id_bureau IN (FROM credits), copies
    FROM (SELECT *, count(*) AS copies FROM bureau_balance GROUP BY ALL)
    UNION ALL
    SELECT 'previous_application', sk_id_curr, sk_id_curr IN (FROM applicants), copies
    FROM (SELECT *, count(*) AS copies FROM previous_application GROUP BY ALL)
    UNION ALL
    SELECT 'pos_cash_balance', sk_id_curr, sk_id_curr IN (FROM applicants), copies
    FROM (SELECT *, count(*) AS copies FROM pos_cash_balance GROUP BY ALL)
    UNION ALL
    SELECT 'installments_payments', sk_id_curr, sk_id_curr IN (FROM applicants), copies
    FROM (SELECT *, count(*) AS copies FROM installments_payments GROUP BY ALL)
    UNION ALL
    SELECT 'credit_card_balance', sk_id_curr, sk_id_curr IN (FROM applicants), copies
    FROM (SELECT *, count(*) AS copies FROM credit_card_balance GROUP BY ALL)
)
SELECT
    table_name,
    sum(copies)::BIGINT AS n_rows,
    sum(IF(link IS NULL, copies, 0))::BIGINT AS n_null_keys,
    sum(IF(link IS NOT NULL AND NOT has_parent, copies, 0))::BIGINT AS n_orphans,
    count(DISTINCT link) AS n_keys,
    max(IF(link IS NULL, 0, key_size))::BIGINT AS max_rows_per_key,
    sum(copies - 1)::BIGINT AS n_repeats
FROM (SELECT *, sum(copies) OVER (PARTITION BY table_name, link) AS key_size FROM links)
GROUP BY table_name
