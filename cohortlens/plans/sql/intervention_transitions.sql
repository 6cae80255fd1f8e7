WITH RECURSIVE {{moves}}
SELECT scenario_name, student_id, probability_before, probability_after, status_before, status_after,
    newly_shortlistable, placement_training, extracurricular_activities
FROM moves
