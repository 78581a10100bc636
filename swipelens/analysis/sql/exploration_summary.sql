WITH t AS MATERIALIZED (${labelled_transactions}), hours AS (
    SELECT hour(paid_at)::INTEGER AS v, avg(is_fraud) AS rate, sum(is_fraud) AS frauds
    FROM t WHERE paid_at IS NOT NULL GROUP BY 1
), days AS (
    SELECT (isodow(paid_at) - 1)::INTEGER AS v, avg(is_fraud) AS rate
    FROM t WHERE paid_at IS NOT NULL GROUP BY 1
), categories AS (
    SELECT category AS v, avg(is_fraud) AS rate, sum(is_fraud) AS frauds
    FROM t WHERE category IS NOT NULL GROUP BY 1
)
SELECT count(*) AS total_transactions, count(*) FILTER (is_fraud = 1) AS fraud_count,
    avg(is_fraud) AS fraud_rate, min(paid_at) AS first_time, max(paid_at) AS last_time,
    count(DISTINCT merchant) AS unique_merchants,
    avg(amt) FILTER (is_fraud = 1) AS avg_fraud_amount,
    avg(amt) FILTER (is_fraud = 0) AS avg_legit_amount,
    avg(age) FILTER (is_fraud = 1) AS avg_fraud_age,
    avg(age) FILTER (is_fraud = 0) AS avg_legit_age,
    (SELECT v FROM hours ORDER BY rate DESC, v LIMIT 1) AS peak_hour,
    (SELECT v FROM hours ORDER BY rate, v LIMIT 1) AS safest_hour,
    (SELECT v FROM days ORDER BY rate DESC, v LIMIT 1) AS peak_weekday,
    (SELECT v FROM days ORDER BY rate, v LIMIT 1) AS safest_weekday,
    (SELECT v FROM categories ORDER BY rate DESC, v LIMIT 1) AS riskiest_category,
    (SELECT v FROM categories WHERE frauds > 0 ORDER BY frauds DESC, v LIMIT 1)
        AS commonest_fraud_category,
    (SELECT v FROM hours WHERE frauds > 0 ORDER BY frauds DESC, v LIMIT 1) AS commonest_fraud_hour
FROM t
