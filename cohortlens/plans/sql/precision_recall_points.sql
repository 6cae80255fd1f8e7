WITH {{curve_points}},
steps AS (
    SELECT *, tp / (tp + fp) AS "precision", tp / nullif(ones, 0) AS recall,
        recall - lag(recall, 1, 0) OVER (PARTITION BY model_name ORDER BY point_no) AS rise
    FROM points
)
SELECT model_name, point_no, threshold, "precision", recall, ones / (ones + zeros) AS prevalence,
    sum("precision" * rise) OVER (PARTITION BY model_name) AS average_precision
FROM steps
