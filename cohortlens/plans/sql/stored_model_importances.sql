WITH {{tree_nodes}},
splits AS (
    SELECT *, gain / sum(gain) OVER (PARTITION BY tree_id)
        / count(DISTINCT tree_id) OVER (PARTITION BY model_name) AS share
    FROM tree_nodes WHERE leaf_value IS NULL
),
measured AS (
    SELECT model_name, input_name, input_no,
        coalesce(CASE model_family WHEN 'logistic' THEN abs(coefficient) WHEN 'forest' THEN sum(share)
            ELSE avg(gain) END, 0) AS importance,
        CASE WHEN model_family != 'logistic' THEN count(gain) END AS split_count
    FROM (SELECT * FROM model_bundles, model_inputs) LEFT JOIN splits USING (model_name, input_name)
    GROUP BY model_name, model_family, input_name, input_no, coefficient
)
SELECT model_name, input_name, importance,
    coalesce(100 * importance / nullif(sum(importance) OVER own, 0), 0) AS importance_pct,
    split_count, 100 * split_count / greatest(sum(split_count) OVER own, 1) AS split_pct,
    row_number() OVER (own ORDER BY importance DESC, input_no)::INTEGER AS importance_rank
FROM measured WINDOW own AS (PARTITION BY model_name)
