WITH {{latest_reports}}
SELECT student_id, report_id, reported_at, campus_id, {{profile_fields}}, label
FROM latest WHERE reported_at > (SELECT max(reported_at) FROM outcome_reports) - INTERVAL (183 * 24) HOUR
