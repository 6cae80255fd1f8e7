WITH {{cohort}},
sizes AS (
    SELECT label, round(0.2 * count(*))::BIGINT AS test, count(*) - test AS train FROM labelled GROUP BY label
)
SELECT split_name, label, n, 100 * n / sum(n) OVER (PARTITION BY split_name) AS pct
FROM sizes UNPIVOT (n FOR split_name IN (train, test)) WHERE n > 0
