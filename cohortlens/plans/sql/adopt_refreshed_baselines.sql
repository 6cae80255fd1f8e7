WITH measured AS (
    WITH RECURSIVE {{labelled_scores}},
    judged AS (SELECT *, 0 AS part, 5e-1 AS cut FROM scores),
    {{metrics}}
    SELECT model_name, f1, mean_probability, std_probability,
        [len([bin FOR bin IN bins IF bin = bin_no]) FOR bin_no IN range(10)] AS histogram
    FROM metrics
),
served AS (
    SELECT model_name, model_version, coalesce(f1, baseline_f1) AS baseline_f1,
        coalesce(mean_probability, baseline_mean) AS baseline_mean,
        coalesce(std_probability, baseline_std) AS baseline_std,
        coalesce(histogram, baseline_histogram) AS baseline_histogram
    FROM model_bundles LEFT JOIN measured USING (model_name)
),
earlier AS (WITH RECURSIVE {{drift_by_day}} SELECT model_name, part, drift_status AS previous_status FROM drift),
renewed AS (WITH RECURSIVE model_bundles AS (FROM served), {{drift_by_day}} FROM drift)
SELECT model_name, part AS log_date, model_version, baseline_f1, baseline_mean, baseline_std, n_predictions,
    mean_shift, psi, drift_status, previous_status, drift_status != previous_status AS status_changed
FROM renewed JOIN earlier USING (model_name, part) JOIN served USING (model_name)
