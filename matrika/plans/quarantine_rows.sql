-- Lines that cannot be tied to a report state: unknown file, no state in the
-- file name, or a state outside the report states. Lines of superseded files are excluded.
WITH files AS (
  SELECT file_id, path,
    CAST(NULLIF(regexp_extract(regexp_extract(path, '([^/]*)$', 1),
      '^AHS_Woman_([0-9]{2})([^0-9]|$)', 1), '') AS INTEGER) AS state_code,
    file_id IN (SELECT replaces_file_id FROM survey_files WHERE replaces_file_id IS NOT NULL) AS superseded
  FROM survey_files
)
SELECT w.file_id, w.record_id, f.path,
  CASE WHEN f.file_id IS NULL THEN 'unknown_file'
       WHEN f.state_code IS NULL THEN 'no_state'
       ELSE 'other_state' END AS reason,
  f.state_code
FROM woman_records w LEFT JOIN files f ON w.file_id = f.file_id
WHERE f.file_id IS NULL
   OR (NOT f.superseded AND (f.state_code IS NULL OR f.state_code NOT IN (8, 10, 18, 20, 21, 22, 23)))
