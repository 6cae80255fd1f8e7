outcomes AS (SELECT *, if(lower(trim(placement_status, ' ')) = 'placed', 1, 0) AS placed FROM students)
