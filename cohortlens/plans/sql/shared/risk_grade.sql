CASE WHEN probability >= 0.9 THEN 'low' WHEN probability >= 0.7 THEN 'moderate'
    WHEN probability >= 0.5 THEN 'borderline' ELSE 'high' END
