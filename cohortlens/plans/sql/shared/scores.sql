{{inputs}},
{{tree_nodes}},
walks AS (
    SELECT row_key, tree_id, 0 AS node_no FROM profiles, model_trees
    UNION ALL
    SELECT row_key, tree_id, if(scaled <= threshold, left_child, right_child)
    FROM walks JOIN tree_nodes USING (tree_id, node_no) JOIN input_values USING (row_key, input_name)
),
terms AS (
    SELECT row_key, model_name, leaf_value AS term
    FROM walks JOIN tree_nodes USING (tree_id, node_no) WHERE leaf_value IS NOT NULL
    UNION ALL
    SELECT row_key, model_name, coefficient * scaled
    FROM input_values, model_bundles WHERE model_family = 'logistic'
),
totals AS (
    SELECT row_key, model_name, list_sum(list_sort(list(term))) AS total, count(*) AS terms
    FROM terms GROUP BY ALL
),
scores AS MATERIALIZED (
    SELECT profiles.*, model_name, model_family, decision_threshold,
        if(model_family = 'forest', total / terms, 1 / (1 + exp(-intercept - total))) AS probability
    FROM totals JOIN model_bundles USING (model_name) JOIN profiles USING (row_key)
),
forest AS (
    SELECT *, round_even(100 * probability, 1) AS likelihood,
        CASE WHEN probability < 0.5 THEN 'High Risk' WHEN probability < 0.75 THEN 'Moderate Risk'
            ELSE 'Interview Ready' END AS risk_tier,
        if(probability >= 0.5, 'Placed', 'Not Placed') AS predicted_status
    FROM scores WHERE model_family = 'forest'
)
