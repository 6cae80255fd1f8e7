SELECT DISTINCT student_id, {{profile_fields}}, placement_status FROM students ORDER BY student_id LIMIT 20
