WITH {{candidates}},
{{sweep}},
best AS (SELECT model_name, first(threshold ORDER BY f1 DESC, cut_no) AS cut FROM swept GROUP BY ALL),
predictions AS (SELECT *, (probability >= cut)::INTEGER AS predicted FROM tested JOIN best USING (model_name)),
{{mcnemar}}
