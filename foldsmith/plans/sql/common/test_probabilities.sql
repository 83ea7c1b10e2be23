-- Each stored fold model's probability for each test row.
SELECT id_code, model_name, repeat_no, fold, 1 / (1 + exp(-sum(leaf_value))) AS probability
FROM {leaves_reached}
WHERE is_train = 0
GROUP BY ALL
