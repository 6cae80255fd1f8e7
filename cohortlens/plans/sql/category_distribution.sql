SELECT field_name, field_value, count(*) AS n,
    100 * n / sum(n) OVER (PARTITION BY field_name) AS pct,
    row_number() OVER (PARTITION BY field_name ORDER BY n DESC, field_value)::INTEGER AS value_rank
FROM students UNPIVOT (field_value FOR field_name IN ({{category_fields}}, placement_status))
GROUP BY field_name, field_value
