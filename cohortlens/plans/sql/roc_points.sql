WITH {{curve_points}},
sized AS (SELECT *, count(*) OVER (PARTITION BY model_name) AS points FROM points)
SELECT model_name, point_no, threshold, tp, fp, tp / nullif(ones, 0) AS tpr, fp / nullif(zeros, 0) AS fpr,
    point_no % greatest(1, points // 30) = 0 OR point_no = points AS in_chart
FROM sized
