WITH RECURSIVE {{labelled_scores}},
judged AS (SELECT *, 0 AS part, 5e-1 AS cut FROM scores),
{{metrics}}
SELECT model_name, tp, fp, fn, tn, accuracy, "precision" AS precision_placed, recall AS recall_placed,
    coalesce(tn / nullif(tn + fn, 0), 0) AS precision_at_risk,
    coalesce(tn / nullif(tn + fp, 0), 0) AS recall_at_risk,
    ((tp + fn) * f1 + (tn + fp) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)) / n AS f1_weighted, roc_auc
FROM metrics
