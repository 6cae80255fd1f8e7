{{logged}},
watched AS (SELECT *, log_date AS part FROM logged),
{{recorded_shares}},
{{drift}},
alerts AS (SELECT * FROM drift WHERE drift_status = 'alert'),
chains AS (
    SELECT model_name, part AS first_date, part, psi FROM alerts today
    WHERE NOT EXISTS (FROM alerts WHERE model_name = today.model_name AND part = today.part - 1)
    UNION ALL
    SELECT alerts.model_name, first_date, alerts.part, alerts.psi
    FROM chains JOIN alerts ON alerts.model_name = chains.model_name AND alerts.part = chains.part + 1
),
spells AS (
    SELECT model_name, first_date, max(part) AS last_date, count(*)::INTEGER AS alert_days, max(psi) AS peak_psi
    FROM chains GROUP BY ALL
)
