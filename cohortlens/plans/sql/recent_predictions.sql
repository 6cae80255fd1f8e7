SELECT log_id, model_used,
    row_number() OVER (PARTITION BY model_used ORDER BY log_id DESC)::INTEGER AS model_rank,
    row_number() OVER (ORDER BY log_id DESC) <= 200 AS in_overall_recent, * EXCLUDE (log_id, model_used)
FROM prediction_log QUALIFY model_rank <= 200
