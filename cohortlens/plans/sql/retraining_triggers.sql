WITH RECURSIVE {{labelled_scores}},
judged AS (SELECT *, 0 AS part, 5e-1 AS cut FROM scores),
{{metrics}},
{{drift_by_day}},
newcomers AS (
    SELECT student_id FROM outcome_reports WHERE placement_status IN ('Placed', 'NotPlaced')
    EXCEPT SELECT student_id FROM labelled
),
observed AS (
    SELECT model_name, coalesce(f1, 0) AS f1,
        (SELECT coalesce(max(alert_days), 0) FROM spells WHERE spells.model_name = model_bundles.model_name) AS run,
        (SELECT count(*) FROM newcomers) / (SELECT nullif(count(*), 0) FROM labelled) AS volume,
        (SELECT make_timestamp(epoch_us(max(logged_at)))::DATE FROM prediction_log)
            - make_timestamp(epoch_us(created_at))::DATE AS age
    FROM model_bundles LEFT JOIN metrics USING (model_name)
)
SELECT model_name, 'drift' AS trigger_name, 'High' AS priority, run::DOUBLE AS observed, run >= 3 AS fired
FROM observed
UNION ALL SELECT model_name, 'f1', 'High', f1, f1 < 0.8 FROM observed
UNION ALL SELECT model_name, 'volume', 'Medium', volume, coalesce(volume > 0.2, false) FROM observed
UNION ALL SELECT model_name, 'calendar', 'Low', age, coalesce(age >= 183, false) FROM observed
