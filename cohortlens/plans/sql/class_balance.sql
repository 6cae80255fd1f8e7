WITH {{cohort}},
classes AS (SELECT label, count(*) AS n FROM labelled GROUP BY ALL),
whole AS (SELECT count(*) AS total, count(DISTINCT label) AS kinds, sum(label) AS ones FROM labelled)
SELECT label, n, 100 * n / total AS pct, total / (kinds * n) AS class_weight,
    (total - ones) / nullif(ones, 0) AS positive_weight,
    100 * abs(total - 2 * ones) / total AS gap_points, gap_points < 10 AS is_balanced
FROM classes, whole
