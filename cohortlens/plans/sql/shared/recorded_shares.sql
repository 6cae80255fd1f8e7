expected AS (
    SELECT model_name, baseline_mean, generate_subscripts(baseline_histogram, 1) - 1 AS bin_no,
        unnest(baseline_histogram) / list_sum(baseline_histogram) AS share
    FROM model_bundles
)
