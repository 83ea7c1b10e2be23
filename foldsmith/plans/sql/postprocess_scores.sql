WITH processed AS (
    SELECT *, unnest(['raw', 'clip', 'round', 'cut']) AS variant,
           unnest([prediction, least(greatest(prediction, 0), 1), round_even(prediction, 0),
                   (prediction > 0.5)::DOUBLE]) AS score
    FROM {labelled_scores}
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM processed WINDOW rising AS (PARTITION BY run_name, variant ORDER BY score)
)
SELECT run_name, variant, count(*) FILTER (score <> prediction) AS n_changed, avg(score) AS mean_score,
       {auc_of_midranks} AS auc
FROM ranked
GROUP BY ALL
