WITH RECURSIVE {{moves}},
tiers(tier) AS (VALUES ('High Risk'), ('Moderate Risk'), ('Interview Ready')),
possible AS (SELECT scenario_name, a.tier AS origin, b.tier AS goal FROM policy_scenarios, tiers a, tiers b)
SELECT scenario_name, origin AS tier_before, goal AS tier_after,
    count(*) FILTER (moves.tier_before = origin AND moves.tier_after = goal) AS student_count,
    count(*) FILTER (moves.tier_before = origin) AS before_total,
    count(*) FILTER (moves.tier_after = goal) AS after_total
FROM possible LEFT JOIN moves USING (scenario_name) GROUP BY scenario_name, origin, goal
