WITH {{cohort}},
ranges(field_name, low, high) AS (VALUES
    ('cgpa', 5, 10), ('ssc_percentage', 35, 100), ('hsc_percentage', 35, 100),
    ('degree_percentage', 35, 100), ('aptitude_test_score', 30, 100), ('technical_skill_score', 30, 100),
    ('soft_skills_rating', 1, 5), ('attendance_percentage', 50, 100), ('backlogs', 0, 8),
    ('internships', 0, 4), ('projects', 0, 8), ('certifications', 0, 10), ('work_experience_months', 0, 33)
),
listed(field_name, choices) AS (VALUES
    ('gender', ['Female', 'Male']), ('placement_training', ['No', 'Yes']),
    ('extracurricular_activities', ['No', 'Yes']),
    ('department', ['CE', 'CS', 'ChemE', 'ECE', 'EE', 'IT', 'ME'])
),
-- The training set is the part without a date.
profiles AS (
    SELECT model_used, make_timestamp(epoch_us(logged_at))::DATE AS log_date, {{profile_fields}}
    FROM prediction_log
    UNION ALL
    SELECT NULL, NULL, {{profile_fields}} FROM labelled
),
binned AS (
    SELECT model_used, log_date, field_name,
        if(number IS NULL, NULL, len([k FOR k IN range(1, 10) IF number >= (10 * low + k * (high - low)) / 10]))
            AS bin
    FROM profiles UNPIVOT INCLUDE NULLS (number FOR field_name IN ({{numeric_fields}}))
    JOIN ranges USING (field_name)
    UNION ALL
    SELECT model_used, log_date, field_name, list_position(choices, word) - 1
    FROM profiles UNPIVOT INCLUDE NULLS (word FOR field_name IN ({{category_fields}}))
    JOIN listed USING (field_name)
),
shares AS (
    SELECT model_used, log_date, field_name, k, count(bin) AS n, greatest(avg((bin = k)::INTEGER), 1e-6) AS share
    FROM binned, range(10) t(k) GROUP BY ALL
),
drifts AS (
    SELECT a.model_used, a.log_date, a.field_name, a.n,
        if(a.n >= 20 AND e.n >= 20, sum((a.share - e.share) * ln(a.share / e.share) ORDER BY a.k), NULL) AS psi
    FROM shares a LEFT JOIN shares e ON e.log_date IS NULL AND e.field_name = a.field_name AND e.k = a.k
    WHERE a.log_date IS NOT NULL
    GROUP BY a.model_used, a.log_date, a.field_name, a.n, e.n
)
SELECT *, if(psi IS NULL, NULL,
    row_number() OVER (PARTITION BY model_used, log_date ORDER BY psi DESC, field_name))::INTEGER AS drift_rank
FROM drifts
