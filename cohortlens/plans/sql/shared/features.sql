-- Needs profiles and the single row maxima.
first_features AS (
    SELECT profiles.*,
        10 * cgpa AS cgpa_percentage,
        (ssc_percentage + hsc_percentage + degree_percentage + 10 * cgpa) / 4 AS overall_academic_score,
        100 - (greatest(ssc_percentage, hsc_percentage, degree_percentage)
            - least(ssc_percentage, hsc_percentage, degree_percentage)) AS academic_consistency,
        degree_percentage - ssc_percentage AS academic_trend,
        5e0 * backlogs AS backlog_penalty,
        20 * soft_skills_rating AS soft_skills_scaled,
        (aptitude_test_score + technical_skill_score + 20 * soft_skills_rating) / 3 AS total_skill_composite,
        technical_skill_score / nullif(aptitude_test_score + 1e-5, 0) AS technical_aptitude_ratio,
        technical_skill_score - 20 * soft_skills_rating AS skill_gap_tech_soft,
        aptitude_test_score - 20 * soft_skills_rating AS skill_gap_apt_soft,
        work_experience_months / 12 AS work_experience_years,
        2e0 * internships + projects + certifications AS practical_exposure_score,
        projects / nullif(internships + 1, 0) AS projects_per_internship,
        if(internships_max = 0, 0, internships / internships_max) AS internships_normalized,
        if(projects_max = 0, 0, projects / projects_max) AS projects_normalized,
        if(certifications_max = 0, 0, certifications / certifications_max) AS certifications_normalized,
        if(work_experience_months_max = 0, 0, work_experience_months / work_experience_months_max)
            AS work_experience_normalized,
        CASE WHEN attendance_percentage IS NOT NULL THEN greatest(75 - attendance_percentage, 0) END
            AS attendance_risk,
        CASE WHEN backlogs IS NOT NULL
            THEN 7e-1 * attendance_percentage + 3e-1 * least(100, greatest(0, 100 - 12.5e0 * backlogs))
        END AS engagement_index,
        if(extracurricular_activities = 'Yes', 1, 0) AS extracurricular_binary,
        if(placement_training = 'Yes', 1, 0) AS placement_training_binary
    FROM profiles, maxima
),
second_features AS (
    SELECT *,
        overall_academic_score - backlog_penalty AS academic_risk_adjusted,
        practical_exposure_score + work_experience_months / 6 AS experience_score,
        25 * (internships_normalized + projects_normalized + certifications_normalized
            + work_experience_normalized) AS portfolio_strength,
        extracurricular_binary + placement_training_binary AS support_index,
        4e-1 * technical_skill_score + 3e-1 * aptitude_test_score + 3e-1 * soft_skills_scaled
            AS interview_readiness_score
    FROM first_features
),
features AS (
    SELECT *,
        35e-2 * interview_readiness_score + 3e-1 * academic_risk_adjusted + 2e-1 * portfolio_strength
            + 15e-2 * attendance_percentage AS placement_readiness_score
    FROM second_features
)
