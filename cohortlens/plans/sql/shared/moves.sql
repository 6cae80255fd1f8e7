{{cohort}},
targeted AS (
    SELECT * FROM cohort JOIN policy_scenarios ON CASE target_segment
        WHEN 'all' THEN true
        WHEN 'untrained' THEN placement_training = 'No'
        WHEN 'trained' THEN placement_training = 'Yes'
        WHEN 'no_extracurriculars' THEN extracurricular_activities = 'No' END
),
changed AS (
    SELECT * REPLACE (
        if(delta_cgpa != 0 AND cgpa IS NOT NULL, least(10, greatest(5, cgpa + delta_cgpa)), cgpa) AS cgpa,
        if(delta_technical_skill_score != 0 AND technical_skill_score IS NOT NULL,
            least(100, greatest(30, technical_skill_score + delta_technical_skill_score)),
            technical_skill_score) AS technical_skill_score,
        if(delta_aptitude_test_score != 0 AND aptitude_test_score IS NOT NULL,
            least(100, greatest(30, aptitude_test_score + delta_aptitude_test_score)),
            aptitude_test_score) AS aptitude_test_score,
        if(delta_attendance_percentage != 0 AND attendance_percentage IS NOT NULL,
            least(100, greatest(50, attendance_percentage + delta_attendance_percentage)),
            attendance_percentage) AS attendance_percentage,
        if(delta_soft_skills_rating != 0 AND soft_skills_rating IS NOT NULL,
            least(5, greatest(1, soft_skills_rating + delta_soft_skills_rating)),
            soft_skills_rating) AS soft_skills_rating,
        if(delta_projects != 0 AND projects IS NOT NULL,
            least(8, greatest(0, projects + delta_projects)), projects) AS projects,
        if(delta_certifications != 0 AND certifications IS NOT NULL,
            least(10, greatest(0, certifications + delta_certifications)), certifications) AS certifications,
        if(delta_internships != 0 AND internships IS NOT NULL,
            least(4, greatest(0, internships + delta_internships)), internships) AS internships
    ) FROM targeted
),
profiles AS (
    SELECT *, concat_ws('/', student_id, scenario_name) AS row_key, true AS zero_fill
    FROM (SELECT * FROM cohort UNION ALL BY NAME SELECT * FROM changed)
),
{{scores}},
moves AS (
    SELECT later.scenario_name, student_id, later.placement_training, later.extracurricular_activities,
        earlier.probability AS probability_before, later.probability AS probability_after,
        earlier.predicted_status AS status_before, later.predicted_status AS status_after,
        earlier.risk_tier AS tier_before, later.risk_tier AS tier_after,
        earlier.probability < 0.5 AND later.probability >= 0.5 AS newly_shortlistable
    FROM forest earlier JOIN forest later USING (student_id)
    WHERE earlier.scenario_name IS NULL AND later.scenario_name IS NOT NULL
)
