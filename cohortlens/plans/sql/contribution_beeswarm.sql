WITH {{cohort}},
profiles AS (SELECT *, student_id AS row_key, false AS zero_fill FROM cohort),
{{inputs}},
{{linear_contributions}},
shown AS (
    SELECT input_no, row_number() OVER (ORDER BY avg(abs(contribution)) DESC, input_no)::INTEGER AS input_rank
    FROM contributions GROUP BY input_no QUALIFY input_rank <= 15
),
dots AS (
    SELECT input_name, student_id, input_rank, contribution, round(raw_value, 6) AS raw_value
    FROM contributions JOIN shown USING (input_no)
)
SELECT *,
    coalesce((raw_value - min(raw_value) OVER own) / nullif(max(raw_value) OVER own - min(raw_value) OVER own, 0), 0)
        AS relative_value,
    0.7 * (percent_rank() OVER (own ORDER BY raw_value, student_id) - 0.5) AS jitter
FROM dots WINDOW own AS (PARTITION BY input_name)
