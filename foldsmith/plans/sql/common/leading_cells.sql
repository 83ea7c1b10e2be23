-- The scaled cells of the leading features.
SELECT * FROM {scaled_cells}
WHERE feature_no IN (6, 12, 22, 33, 34, 53, 68, 81, 99, 108, 126, 139, 174)
