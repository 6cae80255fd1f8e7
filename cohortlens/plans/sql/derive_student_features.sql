WITH profiles AS (SELECT DISTINCT * FROM students),
{{own_maxima}},
{{features}}
SELECT student_id, {{feature_names}} FROM features
