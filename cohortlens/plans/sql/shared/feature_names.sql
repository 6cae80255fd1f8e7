cgpa_percentage, overall_academic_score, academic_consistency, academic_trend, backlog_penalty,
academic_risk_adjusted, soft_skills_scaled, total_skill_composite, technical_aptitude_ratio,
skill_gap_tech_soft, skill_gap_apt_soft, work_experience_years, experience_score,
practical_exposure_score, projects_per_internship, internships_normalized, projects_normalized,
certifications_normalized, work_experience_normalized, portfolio_strength, attendance_risk,
engagement_index, extracurricular_binary, placement_training_binary, support_index,
interview_readiness_score, placement_readiness_score
