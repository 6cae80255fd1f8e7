WITH {{candidates}},
binned AS (
    SELECT *, len([edge FOR edge IN range(1, 10) IF edge / 10 < probability])::INTEGER AS bin_no,
        avg((probability - label) ** 2) OVER (PARTITION BY model_name) AS error
    FROM tested
)
SELECT model_name, bin_no, count(*) AS n, avg(probability) AS mean_probability, avg(label) AS placed_share,
    max(error) AS brier
FROM binned GROUP BY ALL
