WITH ranged AS (
    SELECT *, min(p) OVER g AS lo, max(p) OVER g AS hi, count(*) OVER g AS n,
        if(hi = lo, 0, least(49, floor(50 * (p - lo) / (hi - lo))))::INTEGER AS bin_no,
        (hi - lo) / 50 AS width
    FROM (${usable_scores}) WINDOW g AS (PARTITION BY model_version, is_fraud)
)
SELECT model_version, is_fraud, bin_no, lo + bin_no * width AS bin_start, count(*) AS row_count,
    count(*) / nullif(width, 0) / n AS density
FROM ranged GROUP BY model_version, is_fraud, bin_no, lo, width, n
