-- Each fold model's splits per feature, with the feature's mean and place in its model.
WITH listed AS (
    SELECT *, unnest(range(200)) AS feature_no
    FROM (SELECT DISTINCT model_name, repeat_no, fold FROM tree_nodes)
), counted AS (
    SELECT model_name, repeat_no, fold, feature, feature_no, count(node_id) AS splits
    FROM (SELECT *, 'var_' || feature_no AS feature FROM listed)
    LEFT JOIN tree_nodes USING (model_name, repeat_no, fold, feature)
    GROUP BY ALL
), averaged AS (
    SELECT *, avg(splits) OVER (PARTITION BY model_name, feature) AS mean_splits FROM counted
)
SELECT * EXCLUDE (feature_no),
       dense_rank() OVER (PARTITION BY model_name ORDER BY -mean_splits, feature_no)::INTEGER AS place
FROM averaged
