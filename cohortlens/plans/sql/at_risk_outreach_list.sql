WITH RECURSIVE {{cohort}},
profiles AS (SELECT *, student_id AS row_key, false AS zero_fill FROM cohort),
{{scores}},
tested AS (SELECT * FROM scores WHERE model_family = 'logistic' AND label IS NOT NULL),
{{sweep}},
cheapest AS (SELECT model_name, threshold FROM swept ORDER BY 5 * fp + fn, cut_no LIMIT 1),
{{linear_contributions}},
obstacles AS (
    SELECT student_id, input_name, contribution FROM contributions
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY contribution, input_no) = 1
)
SELECT student_id, campus_id,
    row_number() OVER (PARTITION BY campus_id ORDER BY probability, student_id) AS outreach_rank,
    probability, threshold, input_name AS main_obstacle, contribution AS obstacle_contribution
FROM scores JOIN cheapest USING (model_name) JOIN obstacles USING (student_id)
WHERE label IS NULL AND probability < threshold
