SELECT field_name, placement_status, count(x) AS n, avg(x) AS mean, median(x) AS median
FROM students UNPIVOT INCLUDE NULLS (x FOR field_name IN ({{numeric_fields}}))
WHERE placement_status IS NOT NULL GROUP BY ALL
