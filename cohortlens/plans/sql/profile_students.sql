WITH columns AS (
    SELECT column_name, x IS NULL AS missing, x
    FROM students UNPIVOT INCLUDE NULLS (x FOR column_name IN ({{numeric_fields}}))
    UNION ALL
    SELECT column_name, x IS NULL, NULL
    FROM students UNPIVOT INCLUDE NULLS (x FOR column_name IN ({{category_fields}}, placement_status))
)
SELECT column_name, count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM students)) AS duplicate_rows,
    count(*) FILTER (missing) AS null_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM columns GROUP BY column_name
