-- The held-out scores that have both a label and a probability.
SELECT model_version, is_fraud, fraud_probability AS p
FROM holdout_scores WHERE is_fraud IN (0, 1) AND fraud_probability IS NOT NULL
