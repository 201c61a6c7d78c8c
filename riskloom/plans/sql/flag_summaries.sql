WITH documents AS (
    SELECT sk_id_curr, unnest([*COLUMNS('flag_doc')]) AS flag FROM application_train
), peaks AS (
    SELECT
        sk_id_curr,
        CASE
            WHEN count(flag) < 4 THEN NULL
            WHEN min(flag) = max(flag) THEN 0
            ELSE kurtosis(flag)
        END AS new_doc_ind_kurt
    FROM documents
    GROUP BY sk_id_curr
)
SELECT
    sk_id_curr,
    new_doc_ind_kurt,
    list_sum([0, flag_mobile, flag_landline, flag_email, flag_guarantor])::DOUBLE
        AS new_live_ind_sum
FROM application_train JOIN peaks USING (sk_id_curr)
