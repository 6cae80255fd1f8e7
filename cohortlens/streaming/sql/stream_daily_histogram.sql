WITH {{logged}},
days AS (SELECT model_used, log_date, count(*) AS day_count, avg(probability) AS day_mean FROM logged GROUP BY ALL),
binned AS (SELECT model_used, log_date, {{drift_bin}} AS bin_no FROM logged)
SELECT model_used, log_date, bin_no, count(*) AS n, day_count, day_mean
FROM binned JOIN days USING (model_used, log_date) GROUP BY ALL
