WITH counted AS (
    SELECT column_name, count(*) FILTER (WHERE kind = 'missing') AS n_missing
    FROM (
        SELECT CASE
            WHEN COLUMNS(*) IS NULL THEN 'missing'
            WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE))
                THEN 'missing'
            ELSE 'present'
        END
        FROM application_train
    ) UNPIVOT (kind FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
)
SELECT
    column_name,
    CASE
        WHEN column_name = 'sk_id_curr' THEN 'id'
        WHEN column_name = 'target' THEN 'label'
        WHEN column_name IN ('code_gender', 'flag_own_car', 'flag_own_realty') THEN 'ordinal'
        WHEN column_type = 'VARCHAR' THEN 'one_hot'
        WHEN contains(column_name, 'flag_doc') THEN 'document'
        WHEN contains(column_name, 'flag_') AND NOT contains(column_name, '_flag_') THEN 'live'
        ELSE 'numeric'
    END AS column_role,
    column_role = 'document' AND column_name != 'flag_document_3' AS dropped,
    n_missing
FROM counted JOIN (DESCRIBE application_train) USING (column_name)
