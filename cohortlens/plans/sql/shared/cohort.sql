cohort AS (
    SELECT DISTINCT *, CASE placement_status WHEN 'Placed' THEN 1 WHEN 'NotPlaced' THEN 0 END AS label
    FROM students
),
labelled AS (SELECT * FROM cohort WHERE label IS NOT NULL)
