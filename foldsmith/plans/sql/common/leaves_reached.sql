-- The leaf that each stacked row reaches in each stored tree.
WITH RECURSIVE row_values AS MATERIALIZED {cells},
walk AS (
    SELECT is_train, id_code, unnest((SELECT list(node_id) FROM tree_nodes WHERE node_no = 0)) AS node_id
    FROM {stack}
    UNION ALL
    SELECT walk.is_train, walk.id_code, child.node_id
    FROM walk
    JOIN tree_nodes parent USING (node_id)
    JOIN row_values ON (row_values.id_code, row_values.feature) = (walk.id_code, parent.feature)
    JOIN tree_nodes child USING (model_name, repeat_no, fold, round_no)
    WHERE child.node_no = if(if(coalesce(isnan(stored), true), parent.missing_left,
                                stored <= parent.threshold), parent.left_no, parent.right_no)
)
SELECT is_train, id_code, model_name, repeat_no, fold, round_no, leaf_value
FROM walk JOIN tree_nodes USING (node_id)
WHERE left_no < 0
