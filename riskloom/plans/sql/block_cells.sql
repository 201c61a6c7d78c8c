-- Every cell of the six whole blocks but the key, missing ones included.
SELECT 'application' AS block, sk_id_curr, feature, value::DOUBLE AS value
FROM {application_features}
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
UNION ALL
SELECT 'application', sk_id_curr, column_name || '_' || category, indicator
FROM {level_indicators}
WHERE column_name IN ('organization_type', 'contract_kind', 'education_level', 'occupation_group')
UNION ALL
SELECT 'bureau', sk_id_curr, segment || '_' || feature, value
FROM {bureau_features}
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, segment))))
UNION ALL
SELECT 'bureau', * FROM {bureau_status_shares}
UNION ALL
SELECT 'previous', sk_id_curr, segment || '_' || feature, value
FROM {previous_features}
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, segment))))
UNION ALL
SELECT 'pos_cash', sk_id_curr, feature, value
FROM {pos_cash_features}
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
UNION ALL
SELECT * FROM {all_category_shares}
UNION ALL
SELECT 'installment', sk_id_curr, feature, value
FROM {installment_features}
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
UNION ALL
SELECT 'credit_card', sk_id_curr, feature, value
FROM {credit_card_features}
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
UNION ALL
SELECT 'credit_card', sk_id_curr, 'cc_card_status_' || category || kind[10:], value
FROM {card_status_stats}
UNPIVOT INCLUDE NULLS (value FOR kind IN (COLUMNS('^indicator_')))
