WITH scores AS (
    SELECT run_name, target, kind, score
    FROM (SELECT DISTINCT * FROM oof_scores) UNPIVOT (score FOR kind IN (prediction, train_prediction))
    JOIN train_rows USING (id_code)
    WHERE isfinite(score)
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM scores WINDOW rising AS (PARTITION BY run_name, kind ORDER BY score)
), aucs AS (
    SELECT run_name AS run, kind, {auc_of_midranks} AS auc FROM ranked GROUP BY ALL
), figures AS (
    SELECT run_name,
           (SELECT count(DISTINCT id_code) FROM oof_scores o WHERE o.run_name = r.run_name) AS n_oof,
           (SELECT count(DISTINCT id_code) FROM test_scores t WHERE t.run_name = r.run_name) AS n_test,
           (SELECT auc FROM aucs WHERE run = run_name AND kind = 'prediction') AS cv_auc,
           (SELECT auc FROM aucs WHERE run = run_name AND kind = 'train_prediction') AS train_auc
    FROM saved_runs r
)
SELECT figures.*, printf('classif_CV_%.5f_TR_%.5f', cv_auc, train_auc) AS artifact_name, params_json
FROM figures JOIN saved_runs USING (run_name)
