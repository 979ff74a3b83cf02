SELECT is_fraud = 1 AS fraud, 1 / (1 + exp(5 + 2 * v14)) AS score
FROM card_payments
WHERE is_fraud IN (0, 1) AND isfinite(v14)
