WITH {{candidates}},
judged AS (SELECT *, 0 AS part, 5e-1 AS cut FROM tested),
{{metrics}}
SELECT model_name, model_version AS served_version, coalesce(n, 0) AS n, f1 AS candidate_f1, baseline_f1,
    CASE WHEN metrics.n IS NULL THEN 'no_candidate' WHEN model_version IS NULL THEN 'no_baseline'
        WHEN f1 >= baseline_f1 THEN 'promote' ELSE 'keep' END AS decision
FROM metrics FULL JOIN model_bundles USING (model_name)
