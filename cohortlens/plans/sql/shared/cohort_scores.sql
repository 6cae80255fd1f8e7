{{cohort}},
profiles AS (SELECT *, student_id AS row_key, true AS zero_fill FROM cohort),
{{scores}}
