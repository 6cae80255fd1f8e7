WITH {{logged}},
watched AS (SELECT *, log_date - days_back::INTEGER AS part FROM logged, range(7) t(days_back)),
{{recorded_shares}},
{{drift}}
SELECT * RENAME (part AS window_start) FROM drift
