WITH RECURSIVE {{cohort}},
rules(rule_no, field_name, priority) AS (
    VALUES (1, 'placement_training', 'CRITICAL'), (2, 'aptitude_test_score', 'HIGH'),
        (3, 'soft_skills_rating', 'HIGH'), (4, 'projects', 'MEDIUM'), (5, 'certifications', 'MEDIUM'),
        (6, 'cgpa', 'MEDIUM'), (7, 'internships', 'MEDIUM'), (8, 'extracurricular_activities', 'LOW')
),
trials AS (
    SELECT 0 AS rule_no, * FROM cohort
    UNION ALL SELECT 1, * REPLACE ('Yes' AS placement_training) FROM cohort WHERE placement_training = 'No'
    UNION ALL SELECT 2, * REPLACE (greatest(30, aptitude_test_score + 10) AS aptitude_test_score)
        FROM cohort WHERE aptitude_test_score < 78
    UNION ALL SELECT 3, * REPLACE (greatest(1, soft_skills_rating + 0.5) AS soft_skills_rating)
        FROM cohort WHERE soft_skills_rating < 4.3
    UNION ALL SELECT 4, * REPLACE (greatest(0, projects + 1) AS projects) FROM cohort WHERE projects < 2
    UNION ALL SELECT 5, * REPLACE (greatest(0, certifications + 1) AS certifications)
        FROM cohort WHERE certifications < 2
    UNION ALL SELECT 6, * REPLACE (greatest(5, cgpa + 0.5) AS cgpa) FROM cohort WHERE cgpa < 7.5
    UNION ALL SELECT 7, * REPLACE (greatest(0, internships + 1) AS internships) FROM cohort WHERE internships < 1
    UNION ALL SELECT 8, * REPLACE ('Yes' AS extracurricular_activities)
        FROM cohort WHERE extracurricular_activities = 'No'
),
profiles AS (SELECT *, concat_ws('/', student_id, rule_no) AS row_key, true AS zero_fill FROM trials),
{{scores}},
remedied AS (SELECT * FROM forest JOIN rules USING (rule_no))
SELECT student_id, coalesce(remedied.rule_no, 0) AS rule_no, field_name, coalesce(priority, 'OPTIMAL') AS priority,
    round_even(100 * (remedied.probability - forest.probability), 1) AS uplift
FROM forest LEFT JOIN remedied USING (student_id) WHERE forest.rule_no = 0
