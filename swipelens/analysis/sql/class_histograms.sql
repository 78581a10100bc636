WITH measures AS (
    SELECT is_fraud, unnest(['amount', 'distance', 'age']) AS measure,
        unnest([amt, distance, age]) AS x, unnest([30, 50, 30]) AS k
    FROM (${labelled_transactions})
), ranged AS (
    SELECT *, min(x) OVER (PARTITION BY measure) AS lo, max(x) OVER (PARTITION BY measure) AS hi,
        if(hi = lo, 0, least(k - 1, floor(k * (x - lo) / (hi - lo))))::INTEGER AS bin_no
    FROM measures WHERE x IS NOT NULL
)
SELECT measure, is_fraud, bin_no, lo + bin_no * (hi - lo) / k AS bin_start, count(*) AS row_count
FROM ranged GROUP BY ALL
