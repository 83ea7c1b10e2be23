-- Train and test rows together.
SELECT *, 1 AS is_train FROM train_rows
UNION ALL BY NAME
SELECT *, 0 AS is_train FROM test_rows
