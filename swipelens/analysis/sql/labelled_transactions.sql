-- The labelled transactions, with missing ages filled by their median.
SELECT *, coalesce(stated_age, median(stated_age) OVER ()) AS age
FROM (${measured_transactions}) WHERE is_fraud IN (0, 1)
