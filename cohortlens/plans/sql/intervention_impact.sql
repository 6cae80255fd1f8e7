WITH RECURSIVE {{moves}}
SELECT scenario_name, count(student_id) AS cohort_size,
    coalesce(100 * avg((probability_before >= 0.5)::INTEGER), 0) AS baseline_rate,
    coalesce(100 * avg((probability_after >= 0.5)::INTEGER), 0) AS projected_rate,
    projected_rate - baseline_rate AS uplift, count(*) FILTER (newly_shortlistable) AS newly_placed,
    coalesce(100 * avg(probability_after - probability_before), 0) AS mean_gain
FROM policy_scenarios LEFT JOIN moves USING (scenario_name) GROUP BY scenario_name
