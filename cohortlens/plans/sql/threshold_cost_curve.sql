WITH {{candidates}},
{{sweep}}
SELECT model_name, cut_no, threshold, 5 * fp + fn AS cost, fp AS missed, fn AS false_alarms,
    fp + tn AS at_risk, tn AS caught
FROM swept
