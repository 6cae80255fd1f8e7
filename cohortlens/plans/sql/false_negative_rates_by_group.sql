WITH RECURSIVE {{group_errors}}
PIVOT group_errors ON model_name IN ('logistic_regression', 'random_forest', 'xgboost')
USING max(false_negative_rate) GROUP BY "attribute", group_value
