WITH RECURSIVE {{drift_by_day}}
SELECT *, last_date = (SELECT max(part) FROM drift WHERE model_name = spells.model_name) AS ongoing
FROM spells WHERE alert_days >= 3
