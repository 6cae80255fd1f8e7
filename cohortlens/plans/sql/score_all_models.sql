WITH RECURSIVE {{cohort_scores}}
SELECT student_id, model_name, probability, (probability >= 0.5)::INTEGER AS predicted,
    {{risk_grade}} AS risk_grade
FROM scores
