-- Needs predictions. The tail is the normal density's integral by the midpoint rule.
couples AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b,
        count(*) FILTER (a.predicted = b.predicted) AS n_agree,
        count(*) FILTER (a.predicted != b.predicted) AS n_disagree,
        count(*) FILTER (a.predicted = a.label AND b.predicted != b.label) AS only_a_right,
        count(*) FILTER (a.predicted != a.label AND b.predicted = b.label) AS only_b_right,
        coalesce((abs(only_a_right - only_b_right) - 1) ** 2 / nullif(only_a_right + only_b_right, 0), 0)
            AS chi_square
    FROM predictions a JOIN predictions b ON a.example_id = b.example_id AND a.model_name < b.model_name
    GROUP BY a.model_name, b.model_name
),
tails AS (
    SELECT *, 1 - sqrt(2 * chi_square / pi())
        * list_avg([exp(-chi_square * ((k + 5e-1) / 2e4) ** 2 / 2) FOR k IN range(20000)]) AS tail
    FROM couples
)
SELECT * EXCLUDE (tail), round(tail, 4) AS p_value, tail < 0.05 AS significant FROM tails
