WITH eligible AS {eligible_applications},
known AS (SELECT * FROM eligible WHERE target IS NOT NULL),
codes AS {learned_codes}
SELECT
    sk_id_curr,
    coalesce((
        SELECT code FROM codes
        WHERE column_name = 'code_gender' AND category = a.code_gender
    ), -1) AS code_gender,
    coalesce((
        SELECT code FROM codes
        WHERE column_name = 'flag_own_car' AND category = a.flag_own_car
    ), -1) AS flag_own_car,
    coalesce((
        SELECT code FROM codes
        WHERE column_name = 'flag_own_realty' AND category = a.flag_own_realty
    ), -1) AS flag_own_realty,
    CASE
        WHEN coalesce(organization_type, 'nan') = 'nan' THEN 'organization_type_nan'
        WHEN organization_type IN (SELECT organization_type FROM known)
            THEN 'organization_type_' || organization_type
    END AS organization_type_indicator,
    CASE
        WHEN coalesce(contract_kind, 'nan') = 'nan' THEN 'contract_kind_nan'
        WHEN contract_kind IN (SELECT contract_kind FROM known)
            THEN 'contract_kind_' || contract_kind
    END AS contract_kind_indicator,
    CASE
        WHEN coalesce(education_level, 'nan') = 'nan' THEN 'education_level_nan'
        WHEN education_level IN (SELECT education_level FROM known)
            THEN 'education_level_' || education_level
    END AS education_level_indicator,
    CASE
        WHEN coalesce(occupation_group, 'nan') = 'nan' THEN 'occupation_group_nan'
        WHEN occupation_group IN (SELECT occupation_group FROM known)
            THEN 'occupation_group_' || occupation_group
    END AS occupation_group_indicator,
    (
        SELECT median(amt_income_total) FROM known WHERE organization_type = a.organization_type
    ) AS new_inc_by_org
FROM eligible AS a
WHERE target IS NULL
