WITH {{lenient_outcome}},
cells AS MATERIALIZED (
    SELECT row_no, field, x FROM (SELECT *, row_number() OVER () AS row_no FROM outcomes)
    UNPIVOT INCLUDE NULLS (x FOR field IN ({{numeric_fields}}, placed))
),
couples AS (
    SELECT a.field AS field_a, b.field AS field_b, count(a.x + b.x) AS n,
        CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b USING (row_no) GROUP BY ALL
),
ranks AS (
    SELECT field_a, field_b, row_number() OVER (ORDER BY correlation DESC, field_a)::INTEGER AS outcome_rank
    FROM couples WHERE field_b = 'placed' AND field_a != 'placed' AND correlation IS NOT NULL
)
SELECT * FROM couples LEFT JOIN ranks USING (field_a, field_b)
