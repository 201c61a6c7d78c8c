-- However the payments are batched, the stream ends where the batch job does.
SELECT * FROM {installment_features}
