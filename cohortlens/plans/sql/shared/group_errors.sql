{{labelled_scores}},
grouped AS (SELECT * FROM scores UNPIVOT (group_value FOR "attribute" IN ({{category_fields}}))),
group_errors AS (
    SELECT model_name, "attribute", group_value, count(*) AS n,
        count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (label = 1 AND probability < 0.5) AS false_negatives,
        avg((probability < 0.5)::INTEGER) FILTER (label = 1) AS false_negative_rate,
        avg((probability >= 0.5)::INTEGER) FILTER (label = 1) AS recall,
        avg(((probability >= 0.5) = (label = 1))::INTEGER) AS accuracy
    FROM grouped GROUP BY ALL
)
