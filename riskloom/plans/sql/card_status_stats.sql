SELECT
    sk_id_curr,
    category,
    max(indicator) AS indicator_max,
    avg(indicator) AS indicator_mean,
    sum(indicator)::BIGINT AS indicator_sum,
    var_samp(indicator) AS indicator_var
FROM {level_indicators}
WHERE column_name = 'card_status'
GROUP BY sk_id_curr, category
