-- Needs watched, with model_name, part and probability, and each bin's expected share.
shares AS (
    SELECT model_name, part, baseline_mean, count(*) AS n, avg(probability) AS mean,
        greatest(avg((own_bin = bin_no)::INTEGER), 1e-6) AS a, greatest(share, 1e-6) AS e
    FROM (SELECT *, {{drift_bin}} AS own_bin FROM watched) JOIN expected USING (model_name)
    GROUP BY model_name, part, baseline_mean, bin_no, share
),
drift AS (
    SELECT model_name, part, max(n) AS n_predictions,
        if(n_predictions < 20, 0, max(mean)) AS current_mean,
        if(n_predictions < 20, 0, abs(max(mean) - baseline_mean)) AS mean_shift,
        if(n_predictions < 20, 0, sum((a - e) * ln(a / e))) AS psi,
        CASE WHEN n_predictions < 20 THEN 'insufficient_data'
            WHEN psi > 0.2 OR mean_shift > 0.1 THEN 'alert'
            WHEN psi > 0.1 OR mean_shift > 0.05 THEN 'warn' ELSE 'ok' END AS drift_status
    FROM shares GROUP BY model_name, part, baseline_mean
)
