WITH {{cohort}},
profiles AS (SELECT *, student_id AS row_key FROM labelled),
{{own_maxima}},
{{features}},
{{field_values}},
medians AS (SELECT source_field, coalesce(median(number), 0) AS fill_value FROM numbers GROUP BY ALL),
fitted AS (
    SELECT source_field AS input_name, source_field, NULL::VARCHAR AS category, fill_value,
        avg(coalesce(number, fill_value)) AS center,
        if(count(DISTINCT number) > 1, stddev_pop(coalesce(number, fill_value)), 1) AS spread
    FROM numbers JOIN medians USING (source_field) GROUP BY source_field, fill_value
    UNION ALL
    SELECT source_field || '_' || word, source_field, word,
        (row_number() OVER (PARTITION BY source_field ORDER BY count(*) DESC, word) = 1)::INTEGER, 0, 1
    FROM texts WHERE word IS NOT NULL GROUP BY source_field, word
),
layout AS (SELECT regexp_split_to_array('{{numeric_fields}}, {{feature_names}}, {{category_fields}}', ',\s*') AS sources)
SELECT (row_number() OVER (ORDER BY list_position(sources, source_field), category) - 1)::INTEGER AS input_no,
    fitted.*
FROM fitted, layout
