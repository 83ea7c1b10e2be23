-- Whether the text in field is a finite decimal.
regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
AND coalesce(isfinite(TRY_CAST(field AS DOUBLE)), false)
