WITH RECURSIVE {{cohort_scores}}
SELECT risk_tier, least(29, floor(0.3 * likelihood::DECIMAL(4, 1)))::INTEGER AS bin_no,
    count(*) AS student_count, sum(student_count) OVER (PARTITION BY risk_tier)::BIGINT AS tier_count,
    100 * tier_count / sum(student_count) OVER () AS tier_pct
FROM forest GROUP BY risk_tier, bin_no
