WITH measures AS (
    SELECT is_fraud, unnest(['amount', 'distance']) AS measure, unnest([amt, distance]) AS x
    FROM (${labelled_transactions})
), ranged AS (
    SELECT *, min(x) OVER (PARTITION BY measure) AS lo, max(x) OVER (PARTITION BY measure) AS hi,
        if(hi = lo, 0, least(19, greatest(0, ceil(20 * (x - lo) / (hi - lo)) - 1)))::INTEGER
            AS bin_no
    FROM measures WHERE x IS NOT NULL
)
SELECT measure, bin_no, lo + bin_no * (hi - lo) / 20 AS bin_start, count(*) AS transaction_count,
    sum(is_fraud)::BIGINT AS fraud_count, avg(is_fraud) AS fraud_rate
FROM ranged GROUP BY measure, bin_no, lo, hi HAVING measure = 'amount' OR count(*) >= 10
