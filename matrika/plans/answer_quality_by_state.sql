-- Per report state and answer column: missing, unreadable, non-whole and zero answers.
WITH current_files AS (
  SELECT file_id,
    CASE CAST(NULLIF(regexp_extract(regexp_extract(path, '([^/]*)$', 1),
      '^AHS_Woman_([0-9]{2})([^0-9]|$)', 1), '') AS INTEGER)
      WHEN 8 THEN 'Rajasthan' WHEN 10 THEN 'Bihar' WHEN 18 THEN 'Assam' WHEN 20 THEN 'Jharkhand'
      WHEN 21 THEN 'Odisha' WHEN 22 THEN 'Chhattisgarh' WHEN 23 THEN 'Madhya Pradesh' END AS state
  FROM survey_files
  WHERE file_id NOT IN (SELECT replaces_file_id FROM survey_files WHERE replaces_file_id IS NOT NULL)
),
cells AS (
  SELECT f.state, 'age' AS column_name, w.age AS raw,
    CASE WHEN isfinite(TRY_CAST(regexp_extract(w.age, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
      THEN TRY_CAST(regexp_extract(w.age, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS value
  FROM woman_records w JOIN current_files f ON w.file_id = f.file_id
  WHERE f.state IS NOT NULL
  UNION ALL
  SELECT f.state, 'ever_conceived' AS column_name, w.ever_conceived AS raw,
    CASE WHEN isfinite(TRY_CAST(regexp_extract(w.ever_conceived, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
      THEN TRY_CAST(regexp_extract(w.ever_conceived, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS value
  FROM woman_records w JOIN current_files f ON w.file_id = f.file_id
  WHERE f.state IS NOT NULL
  UNION ALL
  SELECT f.state, 'age_at_first_conception' AS column_name, w.age_at_first_conception AS raw,
    CASE WHEN isfinite(TRY_CAST(regexp_extract(w.age_at_first_conception, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
      THEN TRY_CAST(regexp_extract(w.age_at_first_conception, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS value
  FROM woman_records w JOIN current_files f ON w.file_id = f.file_id
  WHERE f.state IS NOT NULL
  UNION ALL
  SELECT f.state, 'illness_type' AS column_name, w.illness_type AS raw,
    CASE WHEN isfinite(TRY_CAST(regexp_extract(w.illness_type, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
      THEN TRY_CAST(regexp_extract(w.illness_type, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS value
  FROM woman_records w JOIN current_files f ON w.file_id = f.file_id
  WHERE f.state IS NOT NULL
  UNION ALL
  SELECT f.state, 'occupation_status' AS column_name, w.occupation_status AS raw,
    CASE WHEN isfinite(TRY_CAST(regexp_extract(w.occupation_status, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
      THEN TRY_CAST(regexp_extract(w.occupation_status, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS value
  FROM woman_records w JOIN current_files f ON w.file_id = f.file_id
  WHERE f.state IS NOT NULL
  UNION ALL
  SELECT f.state, 'highest_qualification' AS column_name, w.highest_qualification AS raw,
    CASE WHEN isfinite(TRY_CAST(regexp_extract(w.highest_qualification, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
      THEN TRY_CAST(regexp_extract(w.highest_qualification, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS value
  FROM woman_records w JOIN current_files f ON w.file_id = f.file_id
  WHERE f.state IS NOT NULL
  UNION ALL
  SELECT f.state, 'fp_method_used' AS column_name, w.fp_method_used AS raw,
    CASE WHEN isfinite(TRY_CAST(regexp_extract(w.fp_method_used, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
      THEN TRY_CAST(regexp_extract(w.fp_method_used, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS value
  FROM woman_records w JOIN current_files f ON w.file_id = f.file_id
  WHERE f.state IS NOT NULL
  UNION ALL
  SELECT f.state, 'willing_to_get_pregnant' AS column_name, w.willing_to_get_pregnant AS raw,
    CASE WHEN isfinite(TRY_CAST(regexp_extract(w.willing_to_get_pregnant, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
      THEN TRY_CAST(regexp_extract(w.willing_to_get_pregnant, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS value
  FROM woman_records w JOIN current_files f ON w.file_id = f.file_id
  WHERE f.state IS NOT NULL
)
SELECT state, column_name, count(*) AS rows,
  count(*) FILTER (WHERE raw IS NULL OR regexp_full_match(raw, '\s*')) AS missing,
  count(*) FILTER (WHERE NOT (raw IS NULL OR regexp_full_match(raw, '\s*')) AND value IS NULL) AS unreadable,
  count(*) FILTER (WHERE value IS NOT NULL AND NOT (value = floor(value) AND value BETWEEN -2147483648 AND 2147483647)) AS non_whole,
  count(*) FILTER (WHERE value = 0) AS zero
FROM cells GROUP BY state, column_name
