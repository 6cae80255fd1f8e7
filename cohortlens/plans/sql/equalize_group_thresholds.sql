WITH RECURSIVE {{group_errors}},
targets AS (
    SELECT model_name, count(*) FILTER (label = 1 AND probability < 0.5)
        / nullif(count(*) FILTER (label = 1), 0) AS target_rate
    FROM scores GROUP BY ALL
),
cuts AS (SELECT if(k = 199, 99e-2, 1e-2 + k * 98e-2 / 199) AS cut FROM range(200) t(k)),
rates AS (
    SELECT model_name, "attribute", group_value, cut, count(*) FILTER (probability < cut) / count(*) AS rate
    FROM grouped, cuts WHERE label = 1 GROUP BY ALL
),
chosen AS (
    SELECT model_name, "attribute", group_value, coalesce(max(cut) FILTER (rate <= target_rate), 1e-2) AS cut
    FROM rates JOIN targets USING (model_name) GROUP BY ALL
),
judged AS (
    SELECT *, coalesce(cut, 5e-1) AS threshold
    FROM grouped JOIN targets USING (model_name) LEFT JOIN chosen USING (model_name, "attribute", group_value)
)
SELECT model_name, "attribute", group_value, count(*) AS n, count(*) FILTER (label = 1) AS positives,
    target_rate, threshold,
    avg((probability < 0.5)::INTEGER) FILTER (label = 1) AS rate_before,
    avg((probability < threshold)::INTEGER) FILTER (label = 1) AS rate_after,
    count(*) FILTER (label = 0 AND probability >= 0.5) AS false_positives_before,
    count(*) FILTER (label = 0 AND probability >= threshold) AS false_positives_after
FROM judged GROUP BY ALL
