WITH header_columns AS (
  SELECT file_name, generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS column_name FROM branch_headers
),
cells AS (SELECT file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS cell FROM branch_records)
SELECT file_name, position, column_name,
  CASE
    WHEN count(cell) = 0 THEN 'string'
    WHEN count_if(regexp_full_match(cell, whole) AND try_cast(cell AS BIGINT) IS NOT NULL) = count(cell) THEN 'bigint'
    WHEN count_if(regexp_full_match(cell, number) AND isfinite(try_cast(cell AS DOUBLE))) = count(cell) THEN 'double'
    ELSE 'string'
  END AS inferred_type,
  count(cell) AS filled
FROM header_columns LEFT JOIN cells USING (file_name, position), number_syntax
GROUP BY file_name, position, column_name
