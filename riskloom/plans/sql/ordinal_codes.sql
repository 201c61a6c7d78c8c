WITH known AS {eligible_applications}, codes AS {learned_codes}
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
    ), -1) AS flag_own_realty
FROM known AS a
