WITH {{cohort}},
profiles AS (SELECT *, student_id AS row_key, true AS zero_fill FROM cohort),
{{inputs}}
SELECT row_key AS student_id, list(raw_value ORDER BY input_no) AS raw_values,
    list(scaled ORDER BY input_no) AS inputs
FROM input_values GROUP BY ALL
