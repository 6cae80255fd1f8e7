WITH RECURSIVE {{labelled_scores}},
judged AS (SELECT *, 0 AS part, 5e-1 AS cut FROM scores),
{{metrics}}
SELECT model_name, model_version, n AS sample_size, roc_auc, f1, recall, "precision", mean_probability,
    std_probability, [len([bin FOR bin IN bins IF bin = bin_no]) FOR bin_no IN range(10)] AS histogram
FROM metrics JOIN model_bundles USING (model_name)
