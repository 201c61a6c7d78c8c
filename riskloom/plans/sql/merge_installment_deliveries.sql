SELECT *
FROM {installment_features}
JOIN (
    SELECT sk_id_curr, max(year(make_timestamp(epoch_us(received_at))))::INTEGER AS last_year
    FROM installments_payments
    GROUP BY sk_id_curr
) USING (sk_id_curr)
