maxima AS (
    SELECT max(internships) AS internships_max, max(projects) AS projects_max,
        max(certifications) AS certifications_max,
        max(work_experience_months) AS work_experience_months_max
    FROM profiles
)
