counted AS (
    SELECT DISTINCT *, (placement_status = 'Placed')::INTEGER AS label FROM outcome_reports
    WHERE placement_status IN ('Placed', 'NotPlaced')
),
latest AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY reported_at DESC, report_id DESC) = 1
)
