SELECT run_name, count(*) AS n_rows, avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse
FROM {labelled_scores}
GROUP BY run_name
