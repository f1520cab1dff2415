-- Every delivered file checked against the lines present.
WITH per_file AS (
  SELECT file_id, count(*) AS lines, count(DISTINCT w) AS distinct_lines
  FROM woman_records w GROUP BY file_id
)
SELECT f.file_id, f.path,
  CAST(NULLIF(regexp_extract(regexp_extract(f.path, '([^/]*)$', 1),
    '^AHS_Woman_([0-9]{2})([^0-9]|$)', 1), '') AS INTEGER) AS state_code,
  f.declared_rows,
  CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
  CAST(coalesce(p.distinct_lines, 0) AS BIGINT) AS distinct_lines,
  f.file_id IN (SELECT replaces_file_id FROM survey_files WHERE replaces_file_id IS NOT NULL) AS superseded,
  CASE WHEN f.declared_rows IS NULL THEN 'undeclared'
       WHEN f.declared_rows <> coalesce(p.lines, 0) THEN 'mismatch'
       WHEN coalesce(p.lines, 0) = 0 THEN 'header_only'
       ELSE 'ok' END AS status
FROM survey_files f LEFT JOIN per_file p ON p.file_id = f.file_id
