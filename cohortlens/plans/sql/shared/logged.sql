logged AS (
    SELECT *, model_used AS model_name, probability_placed AS probability,
        make_timestamp(epoch_us(logged_at))::DATE AS log_date
    FROM prediction_log WHERE probability_placed BETWEEN 0 AND 1
)
