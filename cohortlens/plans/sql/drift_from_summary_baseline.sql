-- The normal distribution function is the density's integral by the midpoint rule.
WITH edges AS (
    SELECT model_name, baseline_mean, bin_no, ((bin_no + 1) / 10 - baseline_mean) / baseline_std AS z
    FROM model_bundles, range(10) t(bin_no)
),
below AS (
    SELECT model_name, baseline_mean, bin_no,
        if(bin_no = 9, 1, 5e-1 + z * avg(exp(-((z * (k + 5e-1) / 1e5) ** 2) / 2)) / sqrt(2 * pi())) AS chance
    FROM edges, range(100000) t(k) GROUP BY model_name, baseline_mean, bin_no, z
),
expected AS (
    SELECT *, chance - lag(chance, 1, 0) OVER (PARTITION BY model_name ORDER BY bin_no) AS share FROM below
),
{{recent_drift}}
SELECT * EXCLUDE (baseline_mean) FROM served_drift
