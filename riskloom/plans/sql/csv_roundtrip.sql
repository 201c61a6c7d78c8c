WITH tokens AS (SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null']))
SELECT
    sk_id_prev,
    sk_id_curr,
    IF(name_contract_status IN (FROM tokens), NULL, name_contract_status) AS name_contract_status,
    IF(product_kind IN (FROM tokens), NULL, product_kind) AS product_kind,
    IF(sales_channel IN (FROM tokens), NULL, sales_channel) AS sales_channel,
    IF(loan_purpose IN (FROM tokens), NULL, loan_purpose) AS loan_purpose,
    IF(refusal_reason IN (FROM tokens), NULL, refusal_reason) AS refusal_reason,
    amt_annuity, amt_application, amt_credit, rate_down_payment, days_decision, app_credit_perc
FROM {clean_previous}
