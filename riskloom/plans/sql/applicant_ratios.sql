-- Division follows IEEE 754 here. Adding zero makes a negative zero positive first.
WITH operands AS (
    SELECT
        sk_id_curr,
        amt_annuity + 0::DOUBLE AS annuity,
        amt_income_total + 0::DOUBLE AS income,
        amt_credit + 0::DOUBLE AS credit,
        amt_goods_price + 0::DOUBLE AS goods,
        days_birth + 0::DOUBLE AS birth,
        days_employed + 0::DOUBLE AS employ,
        own_car_age + 0::DOUBLE AS car,
        days_last_phone_change + 0::DOUBLE AS phone,
        cnt_children + 0::DOUBLE AS children,
        cnt_fam_members + 0::DOUBLE AS persons
    FROM {clean_applications}
)
SELECT
    sk_id_curr,
    IF(isnan(annuity / (1 + income)), NULL, annuity / (1 + income)) AS new_annuity_to_income_ratio,
    IF(isnan(birth / (1 + employ)), NULL, birth / (1 + employ)) AS new_birth_to_employ_ratio,
    IF(isnan(car / birth), NULL, car / birth) AS new_car_to_birth_ratio,
    IF(isnan(car / employ), NULL, car / employ) AS new_car_to_employ_ratio,
    IF(isnan(credit / annuity), NULL, credit / annuity) AS new_credit_to_annuity_ratio,
    IF(isnan(credit / goods), NULL, credit / goods) AS new_credit_to_goods_ratio,
    IF(isnan(credit / income), NULL, credit / income) AS new_credit_to_income_ratio,
    IF(isnan(employ / birth), NULL, employ / birth) AS new_employ_to_birth_ratio,
    IF(isnan(employ / (birth + 6570)), NULL, employ / (birth + 6570))
        AS new_employ_to_birth_18_ratio,
    IF(isnan(income / (1 + children)), NULL, income / (1 + children)) AS new_inc_per_chld,
    IF(isnan(income / credit), NULL, income / credit) AS new_income_credit_perc,
    IF(isnan(income / persons), NULL, income / persons) AS new_income_per_person,
    IF(isnan(income / (1 + annuity)), NULL, income / (1 + annuity)) AS new_income_to_annuity_ratio,
    IF(isnan(annuity / credit), NULL, annuity / credit) AS new_payment_rate,
    IF(isnan(phone / birth), NULL, phone / birth) AS new_phone_to_birth_ratio,
    IF(isnan(phone / employ), NULL, phone / employ) AS new_phone_to_employed_ratio
FROM operands
