WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM {labelled_scores}
    WINDOW rising AS (PARTITION BY run_name ORDER BY prediction)
)
SELECT run_name, sum(target)::BIGINT AS n_positive, sum(1 - target)::BIGINT AS n_negative,
       {auc_of_midranks} AS auc
FROM ranked
GROUP BY run_name
