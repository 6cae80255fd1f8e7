WITH RECURSIVE {{cohort_scores}}
SELECT student_id, campus_id,
    row_number() OVER (PARTITION BY campus_id ORDER BY likelihood DESC, student_id) AS roster_rank,
    cgpa, ssc_percentage, hsc_percentage, aptitude_test_score, soft_skills_rating, internships, projects,
    certifications, placement_training, likelihood AS placement_prob, risk_tier, predicted_status
FROM forest
