-- Lines of current files divided by their own state text.
WITH current_files AS (
  SELECT file_id,
    CAST(NULLIF(regexp_extract(regexp_extract(path, '([^/]*)$', 1),
      '^AHS_Woman_([0-9]{2})([^0-9]|$)', 1), '') AS INTEGER) AS file_state_code
  FROM survey_files
  WHERE file_id NOT IN (SELECT replaces_file_id FROM survey_files WHERE replaces_file_id IS NOT NULL)
),
rows AS (
  SELECT coalesce(
      CASE WHEN regexp_full_match(trim(w.state, ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[0-9]+')
        THEN TRY_CAST(trim(w.state, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS INTEGER) END,
      CASE replace(lower(trim(w.state, ' ' || chr(9) || chr(10) || chr(13) || chr(12))), '_', ' ')
        WHEN 'rajasthan' THEN 8 WHEN 'bihar' THEN 10 WHEN 'assam' THEN 18 WHEN 'jharkhand' THEN 20
        WHEN 'odisha' THEN 21 WHEN 'chhattisgarh' THEN 22 WHEN 'madhya pradesh' THEN 23 END) AS state_code,
    f.file_state_code, w.file_id, w.record_id, w.age, w.ever_conceived, w.age_at_first_conception,
    w.illness_type, w.occupation_status, w.highest_qualification, w.fp_method_used, w.willing_to_get_pregnant
  FROM woman_records w JOIN current_files f ON w.file_id = f.file_id
)
SELECT * FROM rows WHERE state_code IN (8, 10, 18, 20, 21, 22, 23)
