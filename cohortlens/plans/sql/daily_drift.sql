WITH RECURSIVE {{drift_by_day}}
SELECT * RENAME (part AS log_date) FROM drift
