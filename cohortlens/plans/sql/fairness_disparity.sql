WITH RECURSIVE {{group_errors}},
rates AS (
    SELECT campus_id, model_name, "attribute", group_value, count(*) FILTER (probability < 0.5) / count(*) AS rate
    FROM grouped
    WHERE label = 1 AND list_contains(CASE "attribute" WHEN 'gender' THEN ['Female', 'Male']
        WHEN 'department' THEN ['CE', 'CS', 'ChemE', 'ECE', 'EE', 'IT', 'ME'] ELSE ['No', 'Yes'] END, group_value)
    GROUP BY ALL
)
SELECT campus_id, model_name, "attribute", count(*)::INTEGER AS group_count,
    first(group_value ORDER BY rate DESC, group_value) AS worst_group, max(rate) AS worst_rate,
    first(group_value ORDER BY rate, group_value) AS best_group, min(rate) AS best_rate,
    max(rate) / nullif(min(rate), 0) AS disparity_ratio
FROM rates GROUP BY ALL HAVING count(*) >= 2
