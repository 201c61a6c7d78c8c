SELECT
    sk_id_curr, target, codes.code_gender, codes.flag_own_car, codes.flag_own_realty,
    amt_income_total, amt_credit, amt_annuity, amt_goods_price, cnt_children, cnt_fam_members,
    days_birth, days_employed, days_last_phone_change, own_car_age, ext_source_1, ext_source_2,
    ext_source_3, flag_document_3, flag_mobile, flag_landline, flag_email, flag_guarantor,
    addr_flag_mismatch, days_at_address, region_rating, region_density, cnt_enquiries,
    cnt_references, hour_applied, home_area, amt_rent, amt_savings, new_annuity_to_income_ratio,
    new_birth_to_employ_ratio, new_car_to_birth_ratio, new_car_to_employ_ratio,
    new_credit_to_annuity_ratio, new_credit_to_goods_ratio, new_credit_to_income_ratio,
    new_doc_ind_kurt, new_employ_to_birth_18_ratio, new_employ_to_birth_ratio,
    new_ext_sources_geo, new_ext_sources_mad, new_ext_sources_max, new_ext_sources_mean,
    new_ext_sources_median, new_ext_sources_min, new_ext_sources_prod, new_ext_sources_std,
    new_inc_by_org, new_inc_per_chld, new_income_credit_perc, new_income_per_person,
    new_income_to_annuity_ratio, new_live_ind_sum, new_payment_rate, new_phone_to_birth_ratio,
    new_phone_to_employed_ratio
FROM {eligible_applications}
JOIN {ordinal_codes} AS codes USING (sk_id_curr)
JOIN {applicant_ratios} USING (sk_id_curr)
JOIN {external_score_stats} USING (sk_id_curr)
JOIN {flag_summaries} USING (sk_id_curr)
JOIN {group_median_encode} USING (sk_id_curr)
