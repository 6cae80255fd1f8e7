WITH {{candidates}},
classes AS (
    SELECT model_name, report_row, count(*) FILTER (label = class) AS support,
        count(*) FILTER ((probability >= 0.5)::INTEGER = class) AS predicted,
        count(*) FILTER (label = class AND (probability >= 0.5)::INTEGER = class) AS correct,
        coalesce(correct / nullif(predicted, 0), 0) AS "precision",
        coalesce(correct / nullif(support, 0), 0) AS recall,
        coalesce(2 * correct / nullif(predicted + support, 0), 0) AS f1
    FROM tested, (VALUES ('Placed', 1), ('NotPlaced', 0)) t(report_row, class) GROUP BY model_name, report_row
)
SELECT * FROM classes
UNION ALL
SELECT model_name, kind, sum(support)::BIGINT, sum(predicted)::BIGINT, sum(correct)::BIGINT,
    sum(weight * "precision") / sum(weight), sum(weight * recall) / sum(weight), sum(weight * f1) / sum(weight)
FROM (SELECT *, unnest(['macro', 'weighted']) AS kind, unnest([1, support]) AS weight FROM classes)
GROUP BY model_name, kind
