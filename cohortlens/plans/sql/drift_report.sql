WITH {{recorded_shares}},
{{recent_drift}}
SELECT * FROM served_drift
UNION ALL
SELECT DISTINCT model_used, 0, 0, 0, 0, 0, 'error'
FROM prediction_log ANTI JOIN model_bundles ON model_used = model_name
