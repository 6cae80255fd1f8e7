WITH RECURSIVE {{cohort_scores}}
SELECT campus_id,
    CASE WHEN cgpa <= 7 THEN 1 WHEN cgpa <= 7.5 THEN 2 WHEN cgpa <= 8 THEN 3 WHEN cgpa <= 8.5 THEN 4 ELSE 5 END
        AS band_no,
    count(*) AS student_count, 100 * avg((likelihood >= 50)::INTEGER) AS placement_rate,
    avg(likelihood) AS mean_likelihood
FROM forest WHERE cgpa BETWEEN 0 AND 10 GROUP BY ALL
