tree_nodes AS MATERIALIZED (
    SELECT model_name, tree_id, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, recursive := true)
    FROM model_trees
)
