WITH {{candidates}},
{{sweep}}
SELECT model_name, threshold, 5 * fp + fn AS cost, fp AS missed, fn AS false_alarms, fp + tn AS at_risk,
    tn AS caught, 3 * at_risk // 10 AS manual_estimate, greatest(0, caught - manual_estimate) AS additional
FROM swept QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY cost, cut_no) = 1
