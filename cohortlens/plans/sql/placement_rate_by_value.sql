WITH {{lenient_outcome}},
as_text AS (
    SELECT placed AS hit, {{category_fields}}, COLUMNS('^(internships|projects|certifications)$')::VARCHAR
    FROM outcomes
)
SELECT field_name, field_value, count(*) AS n, sum(hit)::BIGINT AS placed,
    100 * avg(hit) AS placed_pct, 100 * avg(1 - hit) AS not_placed_pct
FROM (UNPIVOT as_text ON COLUMNS(* EXCLUDE (hit)) INTO NAME field_name VALUE field_value) GROUP BY ALL
