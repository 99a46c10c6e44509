WITH cells AS (
  SELECT file_name, line_no, generate_subscripts(fields, 1)::INTEGER AS position, unnest(names) AS column_name,
    unnest(fields) AS cell
  FROM branch_records
),
typed AS (
  SELECT cells.*,
    CASE
      WHEN count(cell) OVER same_column = 0 THEN 'string'
      WHEN bool_and(cell IS NULL OR regexp_full_match(cell, whole) AND try_cast(cell AS BIGINT) IS NOT NULL)
        OVER same_column THEN 'bigint'
      WHEN bool_and(cell IS NULL OR regexp_full_match(cell, number) AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false))
        OVER same_column THEN 'double'
      ELSE 'string'
    END AS inferred_type
  FROM cells, number_syntax WINDOW same_column AS (PARTITION BY file_name, position)
)
SELECT * EXCLUDE (cell),
  if(inferred_type = 'bigint', try_cast(cell AS BIGINT), NULL) AS bigint_value,
  if(inferred_type = 'double', try_cast(cell AS DOUBLE), NULL) AS double_value,
  if(inferred_type = 'string', cell, NULL) AS string_value
FROM typed
