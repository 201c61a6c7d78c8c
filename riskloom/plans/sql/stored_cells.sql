-- One row per application and numeric feature, as stored but with NaN as null.
SELECT sk_id_curr, target, feature, IF(isnan(value::DOUBLE), NULL, value::DOUBLE) AS value
FROM application_train UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (
    sk_id_curr, target, code_gender, flag_own_car, flag_own_realty, organization_type,
    contract_kind, education_level, occupation_group
))))
