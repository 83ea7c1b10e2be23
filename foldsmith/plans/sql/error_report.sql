WITH scored AS {base_errors},
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM (SELECT *, false AS is_trimmed FROM scored
          UNION ALL
          SELECT *, true FROM scored WHERE error < 0.7::DOUBLE)
    WINDOW rising AS (PARTITION BY is_trimmed ORDER BY prediction)
)
SELECT count(*) AS n_scored,
       (SELECT count(*) FROM train_rows) - count(*) AS n_unscored,
       (SELECT {auc_of_midranks} FROM ranked WHERE NOT is_trimmed) AS auc,
       avg(error * error) AS mse,
       count(*) FILTER (high_error = 1) AS n_hard,
       avg(high_error) AS hard_share,
       (SELECT {auc_of_midranks} FROM ranked WHERE is_trimmed) AS trimmed_auc,
       count(*) FILTER (abs_error > 0.7::DOUBLE) AS n_far,
       avg(target) FILTER (abs_error > 0.7::DOUBLE) AS far_positive_share
FROM scored
