{{candidates}},
points AS (
    SELECT DISTINCT model_name, dense_rank() OVER downward AS point_no, probability AS threshold,
        sum(label) OVER downward::BIGINT AS tp, sum(1 - label) OVER downward::BIGINT AS fp,
        sum(label) OVER own AS ones, sum(1 - label) OVER own AS zeros
    FROM tested WINDOW own AS (PARTITION BY model_name), downward AS (PARTITION BY model_name ORDER BY probability DESC)
)
