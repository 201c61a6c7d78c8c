WITH credits AS (
    SELECT * REPLACE (
        IF(isnan(days_credit_enddate), NULL, days_credit_enddate) AS days_credit_enddate,
        IF(isnan(amt_credit_max_overdue), NULL, amt_credit_max_overdue) AS amt_credit_max_overdue,
        IF(isnan(amt_credit_sum), NULL, amt_credit_sum) AS amt_credit_sum,
        IF(isnan(amt_credit_sum_debt), NULL, amt_credit_sum_debt) AS amt_credit_sum_debt,
        IF(isnan(amt_credit_sum_overdue), NULL, amt_credit_sum_overdue) AS amt_credit_sum_overdue,
        IF(isnan(amt_credit_sum_limit), NULL, amt_credit_sum_limit) AS amt_credit_sum_limit,
        IF(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity
    )
    FROM bureau LEFT JOIN {credit_months} USING (sk_id_bureau)
    WHERE sk_id_curr IS NOT NULL
), segmented AS (
    SELECT 'buro' AS segment, * FROM credits
    UNION ALL SELECT 'active', * FROM credits WHERE credit_active = 'Active'
    UNION ALL SELECT 'closed', * FROM credits WHERE credit_active = 'Closed'
), wanted AS (
    SELECT DISTINCT sk_id_curr, unnest(['buro', 'active', 'closed']) AS segment FROM credits
), measured AS (
    SELECT
        sk_id_curr,
        segment,
        avg(days_credit) AS days_credit_mean,
        var_samp(days_credit) AS days_credit_var,
        avg(days_credit_enddate) AS days_credit_enddate_mean,
        avg(days_credit_update) AS days_credit_update_mean,
        avg(credit_day_overdue) AS credit_day_overdue_mean,
        avg(amt_credit_max_overdue) AS amt_credit_max_overdue_mean,
        avg(amt_credit_sum) AS amt_credit_sum_mean,
        coalesce(sum(amt_credit_sum), 0)::DOUBLE AS amt_credit_sum_sum,
        avg(amt_credit_sum_debt) AS amt_credit_sum_debt_mean,
        coalesce(sum(amt_credit_sum_debt), 0)::DOUBLE AS amt_credit_sum_debt_sum,
        avg(amt_credit_sum_overdue) AS amt_credit_sum_overdue_mean,
        avg(amt_credit_sum_limit) AS amt_credit_sum_limit_mean,
        coalesce(sum(amt_credit_sum_limit), 0)::DOUBLE AS amt_credit_sum_limit_sum,
        max(amt_annuity)::DOUBLE AS amt_annuity_max,
        avg(amt_annuity) AS amt_annuity_mean,
        coalesce(sum(cnt_credit_prolong), 0)::DOUBLE AS cnt_credit_prolong_sum,
        min(months_balance_min)::DOUBLE AS months_balance_min_min,
        max(months_balance_max)::DOUBLE AS months_balance_max_max,
        avg(months_balance_size) AS months_balance_size_mean,
        coalesce(sum(months_balance_size), 0)::DOUBLE AS months_balance_size_sum
    FROM segmented
    GROUP BY sk_id_curr, segment
)
SELECT * FROM wanted LEFT JOIN measured USING (sk_id_curr, segment)
