SELECT is_fraud, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM card_payments
WHERE is_fraud IS NOT NULL
GROUP BY is_fraud
