WITH {{cohort}},
factors(field_name, factor) AS (
    VALUES ('cgpa', 10), ('ssc_percentage', 1), ('hsc_percentage', 1), ('aptitude_test_score', 1),
        ('soft_skills_rating', 20), ('projects', 33.3), ('certifications', 33.3)
),
cells AS (
    SELECT *, placement_status = 'Placed' AS is_peer
    FROM (SELECT * FROM cohort UNPIVOT INCLUDE NULLS (x FOR field_name IN ({{numeric_fields}})))
    JOIN factors USING (field_name)
),
compared AS (
    SELECT *, count(*) FILTER (is_peer) OVER campus > 0 AS has_peers,
        avg(x) FILTER (is_peer) OVER campus AS own_mean,
        avg(x) FILTER (is_peer) OVER (PARTITION BY field_name) AS overall_mean
    FROM cells WINDOW campus AS (PARTITION BY field_name, campus_id)
)
SELECT student_id, field_name, least(100, greatest(0, x * factor)) AS student_score,
    least(100, greatest(0, if(has_peers, own_mean, overall_mean) * factor)) AS peer_score,
    if(has_peers, 'campus', 'all') AS peer_scope
FROM compared
