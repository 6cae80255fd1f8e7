WITH {{cohort}},
profiles AS (SELECT *, student_id AS row_key, true AS zero_fill FROM cohort),
{{inputs}}
SELECT row_key AS student_id, input_name, number, word AS category
FROM (FROM numbers UNION ALL BY NAME FROM texts) JOIN model_inputs USING (source_field)
