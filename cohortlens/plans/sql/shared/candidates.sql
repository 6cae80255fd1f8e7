scorable AS (
    SELECT DISTINCT *, true_label AS label FROM run_scores
    WHERE true_label IN (0, 1) AND probability BETWEEN 0 AND 1
),
tested AS (SELECT * FROM scorable WHERE split_name = 'test')
