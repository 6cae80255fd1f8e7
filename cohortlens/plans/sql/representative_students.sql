WITH RECURSIVE {{labelled_scores}}
SELECT campus_id, student_id, probability, count(*) OVER (PARTITION BY campus_id) AS placed_students
FROM scores WHERE model_family = 'boosted' AND label = 1
QUALIFY row_number() OVER (PARTITION BY campus_id ORDER BY abs(probability - 0.75), student_id) = 1
