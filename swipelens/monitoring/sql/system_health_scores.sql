SELECT host_name, sampled_at::DATE AS sample_date, count(*) AS sample_count,
    avg(cpu_usage) AS avg_cpu_usage, avg(memory_usage) AS avg_memory_usage,
    avg(response_time_ms) AS avg_response_time, max(response_time_ms) AS max_response_time,
    quantile_cont(response_time_ms, 0.95) AS p95_response_time,
    if(avg_cpu_usage IS NULL, NULL, least(1, greatest(0, 1 - avg_cpu_usage / 100))) AS cpu_score,
    if(avg_memory_usage IS NULL, NULL, least(1, greatest(0, 1 - avg_memory_usage / 100)))
        AS memory_score,
    if(avg_response_time IS NULL, NULL, least(1, greatest(0, 1 - avg_response_time / 1000)))
        AS response_score,
    (cpu_score + memory_score + response_score) / 3 AS overall_score
FROM (SELECT DISTINCT * FROM system_metrics) GROUP BY 1, 2
