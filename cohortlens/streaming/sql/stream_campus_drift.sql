WITH {{logged}},
watched AS (
    SELECT *, campus_id AS part FROM logged
    QUALIFY row_number() OVER (PARTITION BY campus_id, model_name ORDER BY log_id DESC) <= 200
),
{{recorded_shares}},
{{drift}},
newest AS (SELECT part, model_name, max(log_id) AS latest_log_id FROM watched GROUP BY ALL)
SELECT part AS campus_id, model_name, latest_log_id, n_predictions, current_mean, mean_shift, psi, drift_status
FROM newest JOIN drift USING (part, model_name)
