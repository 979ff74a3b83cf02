WITH scores AS {{scorecard_scores}}
SELECT
    tp + fp + fn + tn AS n,
    * EXCLUDE (threshold_pct),
    (
        SELECT avg(CASE WHEN f.score > g.score THEN 1 WHEN f.score = g.score THEN 0.5 ELSE 0 END)
        FROM scores f JOIN scores g ON f.fraud AND NOT g.fraud
    ) AS auc,
    (SELECT avg(-ln(greatest(if(fraud, score, 1 - score), 1e-15))) FROM scores) AS log_loss
FROM {{fraud_threshold_sweep}}
WHERE threshold_pct = 50
