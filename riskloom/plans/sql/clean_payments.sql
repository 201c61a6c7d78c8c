-- Repayments with NaN as null, and what each says about share, shortfall and timing.
SELECT
    *,
    IF(isnan(amt_payment / (amt_instalment + 0::DOUBLE)), NULL,
        amt_payment / (amt_instalment + 0::DOUBLE)) AS payment_perc,
    IF(isnan(amt_instalment - amt_payment), NULL, amt_instalment - amt_payment) AS payment_diff,
    IF(days_entry_payment > days_instalment, days_entry_payment - days_instalment, 0) AS dpd,
    IF(days_entry_payment < days_instalment, days_instalment - days_entry_payment, 0) AS dbd
FROM (
    SELECT * REPLACE (
        IF(isnan(num_instalment_version), NULL, num_instalment_version) AS num_instalment_version,
        IF(isnan(days_instalment), NULL, days_instalment) AS days_instalment,
        IF(isnan(days_entry_payment), NULL, days_entry_payment) AS days_entry_payment,
        IF(isnan(amt_instalment), NULL, amt_instalment) AS amt_instalment,
        IF(isnan(amt_payment), NULL, amt_payment) AS amt_payment
    )
    FROM installments_payments
)
