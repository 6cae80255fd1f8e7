WITH RECURSIVE {{labelled_scores}},
judged AS (SELECT *, 0 AS part, decision_threshold AS cut FROM scores),
{{metrics}}
SELECT model_name, metric, metric_value,
    coalesce(round(metric_value, 4)
        = round(if(metric = 'brier', min(metric_value) OVER rivals, max(metric_value) OVER rivals), 4), false)
        AS is_best
FROM metrics UNPIVOT INCLUDE NULLS
    (metric_value FOR metric IN (accuracy, "precision", recall, f1, roc_auc, average_precision, brier))
WINDOW rivals AS (PARTITION BY metric)
