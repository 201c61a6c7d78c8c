SELECT
    row_number() OVER (ORDER BY
        received_at, sk_id_prev, sk_id_curr, num_instalment_version, num_instalment_number,
        days_instalment, days_entry_payment, amt_instalment, amt_payment
    )::INTEGER AS row_no,
    received_at, sk_id_prev, sk_id_curr, num_instalment_version, num_instalment_number,
    days_instalment, days_entry_payment, amt_instalment, amt_payment
FROM {clean_payments}
QUALIFY row_no <= 20000
