SELECT id_code, avg(probability) AS prediction, (avg(probability) > 0.5)::INTEGER AS predicted_class
FROM {test_probabilities}
WHERE model_name = 'stumps'
GROUP BY id_code
