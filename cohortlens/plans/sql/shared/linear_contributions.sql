-- Needs the inputs of every student.
means AS (
    SELECT input_name, avg(scaled) AS mean FROM input_values JOIN labelled ON row_key = student_id GROUP BY ALL
),
contributions AS (
    SELECT *, row_key AS student_id, coefficient * (scaled - mean) AS contribution
    FROM input_values JOIN means USING (input_name)
)
