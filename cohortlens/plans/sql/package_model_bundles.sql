WITH RECURSIVE profiles AS (
    SELECT k::INTEGER AS row_key, false AS zero_fill,
        (5 + 0.05 * k)::DOUBLE AS cgpa, (35 + 0.65 * k)::DOUBLE AS ssc_percentage,
        ssc_percentage AS hsc_percentage, ssc_percentage AS degree_percentage,
        (30 + 0.7 * k)::DOUBLE AS aptitude_test_score, aptitude_test_score AS technical_skill_score,
        (1 + 0.04 * k)::DOUBLE AS soft_skills_rating, (50 + 0.5 * k)::DOUBLE AS attendance_percentage,
        round_even(0.08 * k, 0)::BIGINT AS backlogs, round_even(0.04 * k, 0)::BIGINT AS internships,
        backlogs AS projects, round_even(0.1 * k, 0)::BIGINT AS certifications,
        round_even(0.33 * k, 0)::BIGINT AS work_experience_months,
        'Male' AS gender, 'Yes' AS placement_training, 'Yes' AS extracurricular_activities, 'CS' AS department
    FROM range(101) t(k)
),
{{scores}}
SELECT model_name, row_key AS probe_no, model_version, probability, {{risk_grade}} AS risk_grade
FROM scores JOIN model_bundles USING (model_name)
