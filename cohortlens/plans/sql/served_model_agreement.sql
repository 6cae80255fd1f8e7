WITH RECURSIVE {{labelled_scores}},
predictions AS (
    SELECT student_id AS example_id, model_name, label, (probability >= decision_threshold)::INTEGER AS predicted
    FROM scores
),
{{mcnemar}}
