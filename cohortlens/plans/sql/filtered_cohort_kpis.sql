WITH RECURSIVE {{cohort_scores}},
banded AS (
    SELECT *, CASE WHEN cgpa < 7 THEN 'low' WHEN cgpa > 8 THEN 'high' WHEN cgpa >= 7 THEN 'middle' END AS band
    FROM forest
)
SELECT d AS department, g AS gender, t AS placement_training, e AS extracurricular_activities, b AS cgpa_band,
    count(*) AS cohort_size, count(*) FILTER (probability >= 0.5) AS placed_count,
    count(*) FILTER (likelihood < 40) AS critical_count,
    100 * placed_count / cohort_size AS placement_rate, avg(likelihood) AS mean_likelihood
FROM banded,
    unnest(list_distinct(['ALL', department])) departments(d),
    unnest(list_distinct(['ALL', gender])) genders(g),
    unnest(list_distinct(['ALL', placement_training])) trainings(t),
    unnest(list_distinct(['ALL', extracurricular_activities])) activities(e),
    unnest(list_distinct(['ALL', band])) bands(b)
GROUP BY d, g, t, e, b
