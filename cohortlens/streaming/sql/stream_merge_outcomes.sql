WITH {{latest_reports}},
history AS (
    SELECT student_id, count(*) AS report_count, count(DISTINCT label) = 2 AS conflicting FROM counted GROUP BY ALL
)
SELECT student_id, report_id, reported_at, campus_id, label, report_count, conflicting
FROM latest JOIN history USING (student_id)
