SELECT DISTINCT *,
    CASE WHEN alert_type IN ('model_drift', 'performance_degradation', 'system_error') THEN 'high'
        WHEN alert_type IN ('high_latency', 'data_quality') THEN 'medium' ELSE 'low' END AS severity
FROM monitor_alerts
WHERE raised_at > (SELECT max(raised_at) FROM monitor_alerts) - INTERVAL 24 HOUR
