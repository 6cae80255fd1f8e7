WITH {{latest_reports}}
SELECT student_id, campus_id, {{profile_fields}}, placement_status, report_id,
    if(student_id IN (SELECT student_id FROM students), 'updated', 'inserted') AS origin
FROM latest
UNION ALL
SELECT DISTINCT *, NULL, 'kept' FROM students ANTI JOIN latest USING (student_id)
