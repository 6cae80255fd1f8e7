WITH RECURSIVE {{cohort_scores}}
SELECT campus_id, count(*) AS cohort_size,
    count(*) FILTER (probability >= 0.5) AS placed_count, 100 * placed_count / cohort_size AS placement_rate,
    count(*) FILTER (likelihood < 40) AS critical_count, 100 * critical_count / cohort_size AS critical_pct,
    avg(likelihood) AS mean_likelihood, list_sort(max(likelihood, 30)) AS top_likelihoods
FROM forest GROUP BY campus_id
