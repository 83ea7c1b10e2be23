SELECT id_code, model_name, repeat_no, 1 - avg(probability) AS p0, avg(probability) AS p1
FROM {test_probabilities}
GROUP BY ALL
