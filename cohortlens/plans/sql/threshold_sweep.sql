WITH {{candidates}},
{{sweep}}
SELECT model_name, cut_no, threshold, tp, fp, fn, tn, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, f1,
    row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, cut_no) = 1 AS is_best
FROM swept
