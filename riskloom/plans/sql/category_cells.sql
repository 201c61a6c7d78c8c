-- One row per table row and string column, with null as the level 'nan'.
SELECT table_name, sk_id_curr, column_name, coalesce(category, 'nan') AS category
FROM (
    SELECT 'application_train' AS table_name, sk_id_curr, column_name, category
    FROM {eligible_applications} UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        code_gender, flag_own_car, flag_own_realty, organization_type, contract_kind,
        education_level, occupation_group
    ))
    UNION ALL
    SELECT 'bureau', sk_id_curr, column_name, category
    FROM bureau UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        credit_active, credit_currency, credit_kind
    ))
    UNION ALL
    SELECT 'bureau_balance', NULL, column_name, category
    FROM bureau_balance UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        month_status
    ))
    UNION ALL
    SELECT 'previous_application', sk_id_curr, column_name, category
    FROM previous_application UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        name_contract_status, product_kind, sales_channel, loan_purpose, refusal_reason
    ))
    UNION ALL
    SELECT 'pos_cash_balance', sk_id_curr, column_name, category
    FROM pos_cash_balance UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        loan_status
    ))
    UNION ALL
    SELECT 'credit_card_balance', sk_id_curr, column_name, category
    FROM credit_card_balance UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        card_status
    ))
)
