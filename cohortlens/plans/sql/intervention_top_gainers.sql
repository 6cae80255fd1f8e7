WITH RECURSIVE {{moves}},
gains AS (SELECT *, round_even(100 * (probability_after - probability_before), 1) AS prob_gain FROM moves)
SELECT scenario_name,
    row_number() OVER (PARTITION BY scenario_name ORDER BY prob_gain DESC, student_id)::INTEGER AS gain_rank,
    student_id, round_even(100 * probability_before, 1) AS baseline_prob,
    round_even(100 * probability_after, 1) AS projected_prob, prob_gain, newly_shortlistable,
    placement_training, extracurricular_activities
FROM gains QUALIFY gain_rank <= 50
