cgpa, ssc_percentage, hsc_percentage, degree_percentage, aptitude_test_score, technical_skill_score,
soft_skills_rating, attendance_percentage, backlogs, internships, projects, certifications,
work_experience_months
