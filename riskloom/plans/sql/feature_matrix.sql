WITH credits AS {bureau_features}, earlier AS {previous_features}
SELECT
    sk_id_curr, target, code_gender, flag_own_car, flag_own_realty, amt_income_total,
    amt_credit, days_employed, ext_source_2, flag_document_3, new_birth_to_employ_ratio,
    new_credit_to_annuity_ratio, new_doc_ind_kurt, new_employ_to_birth_18_ratio,
    new_ext_sources_geo, new_ext_sources_mean, new_ext_sources_std, new_inc_by_org,
    new_live_ind_sum,
    buro.days_credit_var AS buro_days_credit_var,
    buro.amt_credit_sum_mean AS buro_amt_credit_sum_mean,
    buro.amt_credit_sum_debt_sum AS buro_amt_credit_sum_debt_sum,
    buro.months_balance_min_min AS buro_months_balance_min_min,
    buro.months_balance_size_sum AS buro_months_balance_size_sum,
    active.days_credit_mean AS active_days_credit_mean,
    active.amt_credit_sum_debt_sum AS active_amt_credit_sum_debt_sum,
    closed.amt_credit_sum_sum AS closed_amt_credit_sum_sum,
    closed.months_balance_size_mean AS closed_months_balance_size_mean,
    prev.app_credit_perc_mean AS prev_app_credit_perc_mean,
    prev.days_decision_max AS prev_days_decision_max,
    prev.cnt_payment_sum AS prev_cnt_payment_sum,
    approved.amt_annuity_mean AS approved_amt_annuity_mean,
    approved.cnt_payment_sum AS approved_cnt_payment_sum,
    refused.app_credit_perc_max AS refused_app_credit_perc_max,
    refused.cnt_payment_sum AS refused_cnt_payment_sum,
    pos_months_balance_max, pos_sk_dpd_mean, pos_count, instal_num_instalment_version_nunique,
    instal_dpd_mean, instal_payment_perc_mean, instal_payment_perc_var, instal_amt_payment_sum,
    instal_count, cc_amt_balance_mean, cc_amt_balance_var, cc_amt_drawings_sum, cc_count
FROM {application_features}
LEFT JOIN (FROM credits WHERE segment = 'buro') AS buro USING (sk_id_curr)
LEFT JOIN (FROM credits WHERE segment = 'active') AS active USING (sk_id_curr)
LEFT JOIN (FROM credits WHERE segment = 'closed') AS closed USING (sk_id_curr)
LEFT JOIN (FROM earlier WHERE segment = 'prev') AS prev USING (sk_id_curr)
LEFT JOIN (FROM earlier WHERE segment = 'approved') AS approved USING (sk_id_curr)
LEFT JOIN (FROM earlier WHERE segment = 'refused') AS refused USING (sk_id_curr)
LEFT JOIN {pos_cash_features} USING (sk_id_curr)
LEFT JOIN {installment_features} USING (sk_id_curr)
LEFT JOIN {credit_card_features} USING (sk_id_curr)
WHERE target IS NOT NULL
