SELECT model_name, count(log_id) AS predictions
FROM model_bundles LEFT JOIN prediction_log ON model_used = model_name GROUP BY ALL
UNION ALL
SELECT 'total', count(*) FROM prediction_log
