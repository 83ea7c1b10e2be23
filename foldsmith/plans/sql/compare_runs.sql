WITH paired AS (
    SELECT *, max(prediction) FILTER (run_name = 'base') OVER (PARTITION BY id_code) AS base
    FROM {labelled_scores}
), views AS (
    SELECT run_name, target, 'all' AS view, prediction AS score FROM paired
    UNION ALL
    SELECT run_name, target, unnest(['shared', 'base']), unnest([prediction, base])
    FROM paired WHERE base IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM views WINDOW rising AS (PARTITION BY run_name, view ORDER BY score)
), aucs AS (
    SELECT run_name AS run, view, {auc_of_midranks} AS auc FROM ranked GROUP BY ALL
)
SELECT run_name, count(*) AS n_rows, sum(target)::BIGINT AS n_positive,
       (SELECT auc FROM aucs WHERE run = run_name AND view = 'all') AS auc,
       avg(error * error) AS mse, count(base) AS n_shared,
       (SELECT auc FROM aucs WHERE run = run_name AND view = 'shared')
       - (SELECT auc FROM aucs WHERE run = run_name AND view = 'base') AS auc_gain
FROM paired
GROUP BY run_name
