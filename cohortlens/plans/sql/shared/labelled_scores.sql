{{cohort}},
profiles AS (SELECT *, student_id AS row_key, false AS zero_fill FROM labelled),
{{scores}}
