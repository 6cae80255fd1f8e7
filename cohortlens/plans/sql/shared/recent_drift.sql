{{logged}},
watched AS (
    SELECT *, 0 AS part FROM logged
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY log_id DESC) <= 200
),
{{drift}},
served_drift AS (
    SELECT model_name, baseline_mean, coalesce(n_predictions, 0) AS n_predictions,
        coalesce(current_mean, 0) AS current_mean, coalesce(mean_shift, 0) AS mean_shift,
        coalesce(psi, 0) AS psi, coalesce(drift_status, 'insufficient_data') AS drift_status
    FROM model_bundles LEFT JOIN drift USING (model_name)
)
