-- Needs judged, with part, model_name, label, probability and cut.
ranked AS (
    SELECT *, (probability >= cut)::INTEGER AS predicted,
        rank() OVER (own ORDER BY probability)
            + (count(*) OVER (PARTITION BY part, model_name, probability) - 1) / 2 AS mid_rank,
        avg(label) OVER (own ORDER BY probability DESC) AS precision_here
    FROM judged WINDOW own AS (PARTITION BY part, model_name)
),
counted AS (
    SELECT part, model_name, count(*) AS n,
        count(*) FILTER (label = 1 AND predicted = 1) AS tp,
        count(*) FILTER (label = 0 AND predicted = 1) AS fp,
        count(*) FILTER (label = 1 AND predicted = 0) AS fn,
        count(*) FILTER (label = 0 AND predicted = 0) AS tn,
        avg(mid_rank) FILTER (label = 1) AS positive_rank,
        avg(precision_here) FILTER (label = 1) AS mean_precision,
        avg((probability - label) ** 2) AS brier,
        avg(probability) AS mean_probability,
        stddev_pop(probability) AS std_probability,
        list({{drift_bin}}) AS bins
    FROM ranked GROUP BY part, model_name
),
metrics AS (
    SELECT *,
        (tp + tn) / n AS accuracy,
        coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        (positive_rank - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS roc_auc,
        CASE WHEN fp + tn > 0 THEN mean_precision END AS average_precision
    FROM counted
)
