WITH {{candidates}},
judged AS (SELECT *, split_name AS part, 5e-1 AS cut FROM scorable),
{{metrics}}
SELECT model_name, coalesce(train.n, 0) AS train_rows, coalesce(test.n, 0) AS test_rows,
    train.roc_auc AS train_auc, test.roc_auc AS test_auc, train_auc - test_auc AS gap,
    CASE WHEN abs(gap) < 0.01 THEN 'fine' WHEN gap IS NOT NULL THEN 'investigate' ELSE 'unknown' END AS verdict
FROM (FROM metrics WHERE part = 'train') train FULL JOIN (FROM metrics WHERE part = 'test') test USING (model_name)
