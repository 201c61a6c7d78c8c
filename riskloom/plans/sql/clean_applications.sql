-- All applications, with NaN and the "never employed" marker as null.
SELECT * REPLACE (
    IF(isnan(amt_income_total), NULL, amt_income_total) AS amt_income_total,
    IF(isnan(amt_credit), NULL, amt_credit) AS amt_credit,
    IF(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity,
    IF(isnan(amt_goods_price), NULL, amt_goods_price) AS amt_goods_price,
    IF(isnan(cnt_fam_members), NULL, cnt_fam_members) AS cnt_fam_members,
    IF(isnan(days_last_phone_change), NULL, days_last_phone_change) AS days_last_phone_change,
    IF(isnan(own_car_age), NULL, own_car_age) AS own_car_age,
    IF(isnan(ext_source_1), NULL, ext_source_1) AS ext_source_1,
    IF(isnan(ext_source_2), NULL, ext_source_2) AS ext_source_2,
    IF(isnan(ext_source_3), NULL, ext_source_3) AS ext_source_3,
    IF(isnan(region_density), NULL, region_density) AS region_density,
    IF(isnan(home_area), NULL, home_area) AS home_area,
    IF(isnan(amt_rent), NULL, amt_rent) AS amt_rent,
    IF(isnan(amt_savings), NULL, amt_savings) AS amt_savings,
    nullif(days_employed, 365243) AS days_employed
)
FROM application_train
