WITH earlier AS (
    SELECT * FROM {clean_previous} WHERE sk_id_curr IS NOT NULL
), segmented AS (
    SELECT 'prev' AS segment, * FROM earlier
    UNION ALL SELECT 'approved', * FROM earlier WHERE name_contract_status = 'Approved'
    UNION ALL SELECT 'refused', * FROM earlier WHERE name_contract_status = 'Refused'
), wanted AS (
    SELECT DISTINCT sk_id_curr, unnest(['prev', 'approved', 'refused']) AS segment FROM earlier
), measured AS (
    SELECT
        sk_id_curr,
        segment,
        max(amt_annuity)::DOUBLE AS amt_annuity_max,
        avg(amt_annuity) AS amt_annuity_mean,
        max(amt_application)::DOUBLE AS amt_application_max,
        avg(amt_application) AS amt_application_mean,
        max(amt_credit)::DOUBLE AS amt_credit_max,
        avg(amt_credit) AS amt_credit_mean,
        max(app_credit_perc)::DOUBLE AS app_credit_perc_max,
        IF(isnan(avg(app_credit_perc)), NULL, avg(app_credit_perc)) AS app_credit_perc_mean,
        max(amt_down_payment)::DOUBLE AS amt_down_payment_max,
        avg(amt_down_payment) AS amt_down_payment_mean,
        max(amt_goods_price)::DOUBLE AS amt_goods_price_max,
        avg(amt_goods_price) AS amt_goods_price_mean,
        max(hour_appr_process_start)::DOUBLE AS hour_appr_process_start_max,
        avg(hour_appr_process_start) AS hour_appr_process_start_mean,
        max(rate_down_payment)::DOUBLE AS rate_down_payment_max,
        avg(rate_down_payment) AS rate_down_payment_mean,
        max(days_decision)::DOUBLE AS days_decision_max,
        avg(days_decision) AS days_decision_mean,
        avg(cnt_payment) AS cnt_payment_mean,
        coalesce(sum(cnt_payment), 0)::DOUBLE AS cnt_payment_sum
    FROM segmented
    GROUP BY sk_id_curr, segment
)
SELECT * FROM wanted LEFT JOIN measured USING (sk_id_curr, segment)
