-- Needs profiles with a unique row_key and the flag zero_fill.
maxima AS (SELECT DISTINCT COLUMNS('_max$') FROM model_bundles),
{{features}},
{{field_values}},
unfilled AS (
    SELECT row_key, input_name, number FROM numbers JOIN model_inputs USING (source_field)
    UNION ALL
    SELECT row_key, input_name, (word = category)::INTEGER FROM texts JOIN model_inputs USING (source_field)
),
input_values AS MATERIALIZED (
    SELECT row_key, input_no, input_name, coefficient,
        coalesce(number, if(zero_fill, 0, fill_value)) AS raw_value,
        (raw_value - center) / spread AS scaled
    FROM unfilled JOIN model_inputs USING (input_name) JOIN profiles USING (row_key)
)
