SELECT run_name, target, count(*) AS n_rows, count(*) FILTER (error > 0.7::DOUBLE) AS n_hard,
       avg(error) AS mean_error, avg(error * error) AS mse, max(abs(error)) AS max_abs_error
FROM {labelled_scores}
GROUP BY ALL
