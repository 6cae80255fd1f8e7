WITH {{cohort}},
profiles AS (SELECT *, student_id AS row_key, false AS zero_fill FROM cohort),
{{inputs}},
{{linear_contributions}}
SELECT student_id, input_name, contribution,
    (SELECT intercept FROM model_bundles WHERE model_family = 'logistic')
        + sum(coefficient * mean) OVER (PARTITION BY student_id) AS base_value
FROM contributions
