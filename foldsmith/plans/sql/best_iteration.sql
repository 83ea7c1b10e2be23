WITH staged AS (
    SELECT repeat_no, fold, round_no, target,
           sum(leaf_value) OVER (PARTITION BY id_code, repeat_no, fold ORDER BY round_no) AS score
    FROM {leaves_reached} JOIN train_rows USING (id_code)
    WHERE model_name = 'deep'
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM staged WINDOW rising AS (PARTITION BY repeat_no, fold, round_no ORDER BY score)
), curves AS (
    SELECT repeat_no, fold, round_no, {auc_of_midranks} AS auc FROM ranked GROUP BY ALL
), traced AS (
    SELECT *, arg_min(round_no, (-auc, round_no)) OVER so_far AS best
    FROM curves WINDOW so_far AS (PARTITION BY repeat_no, fold ORDER BY round_no)
), stopped AS (
    SELECT * FROM traced
    QUALIFY round_no <= coalesce(
        min(round_no) FILTER (round_no - best >= 100) OVER (PARTITION BY repeat_no, fold), round_no)
)
SELECT repeat_no, fold, round_no, auc,
       round_no = max(best) OVER (PARTITION BY repeat_no, fold) AS is_best
FROM stopped
