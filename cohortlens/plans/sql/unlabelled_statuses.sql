SELECT placement_status, count(*) AS row_count, count(DISTINCT student_id) AS students,
    count(DISTINCT campus_id) AS campuses
FROM students WHERE coalesce(placement_status, '') NOT IN ('Placed', 'NotPlaced') GROUP BY ALL
