-- Needs features with a unique row_key.
numbers AS (
    SELECT * FROM (SELECT row_key, {{numeric_fields}}, {{feature_names}} FROM features)
    UNPIVOT INCLUDE NULLS (number FOR source_field IN ({{numeric_fields}}, {{feature_names}}))
),
texts AS (
    SELECT * FROM (SELECT row_key, {{category_fields}} FROM features)
    UNPIVOT INCLUDE NULLS (word FOR source_field IN ({{category_fields}}))
)
