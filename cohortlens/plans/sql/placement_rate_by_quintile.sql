WITH {{lenient_outcome}},
cells AS (
    SELECT field_name, x, placed AS hit FROM outcomes UNPIVOT (x FOR field_name IN
        (cgpa, ssc_percentage, hsc_percentage, aptitude_test_score, soft_skills_rating))
),
sorted AS (SELECT field_name, list(x ORDER BY x) AS xs, count(*) - 1 AS steps FROM cells GROUP BY field_name),
edges AS (
    SELECT DISTINCT field_name,
        xs[k * steps // 5 + 1] + (xs[(k * steps + 4) // 5 + 1] - xs[k * steps // 5 + 1]) * (k * steps % 5 / 5)
            AS edge
    FROM sorted, range(6) t(k)
),
bins AS (
    SELECT field_name, row_number() OVER upward::INTEGER AS bin_no, edge AS lower_edge,
        coalesce(lead(edge) OVER upward, edge) AS upper_edge
    FROM edges WINDOW upward AS (PARTITION BY field_name ORDER BY edge)
)
SELECT bins.*, count(*) AS n, sum(hit)::BIGINT AS placed, 100 * avg(hit) AS placed_pct
FROM bins JOIN cells USING (field_name) WHERE (x > lower_edge OR bin_no = 1) AND x <= upper_edge GROUP BY ALL
