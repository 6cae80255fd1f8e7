-- Needs tested, with model_name, label and probability.
cuts AS (
    SELECT k::INTEGER AS cut_no, if(k = 199, 99e-2, 1e-2 + k * 98e-2 / 199) AS threshold FROM range(200) t(k)
),
swept AS (
    SELECT model_name, cut_no, threshold,
        count(*) FILTER (label = 1 AND probability >= threshold) AS tp,
        count(*) FILTER (label = 0 AND probability >= threshold) AS fp,
        count(*) FILTER (label = 1 AND probability < threshold) AS fn,
        count(*) FILTER (label = 0 AND probability < threshold) AS tn,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM tested, cuts GROUP BY model_name, cut_no, threshold
)
