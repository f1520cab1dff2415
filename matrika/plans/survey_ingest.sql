-- The typed all-states survey table: lines of current files named for a report
-- state, answers read as decimal numbers (measures) or whole numbers (codes).
WITH current_files AS (
  SELECT file_id,
    CAST(NULLIF(regexp_extract(regexp_extract(path, '([^/]*)$', 1),
      '^AHS_Woman_([0-9]{2})([^0-9]|$)', 1), '') AS INTEGER) AS state_code
  FROM survey_files
  WHERE file_id NOT IN (SELECT replaces_file_id FROM survey_files WHERE replaces_file_id IS NOT NULL)
), numbers AS (
  SELECT w.file_id, w.record_id, f.state_code, w.district_code, w.interviewed_at,
    TRY_CAST(regexp_extract(w.age, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS age,
    TRY_CAST(regexp_extract(w.age_at_first_conception, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS age_at_first_conception,
    TRY_CAST(regexp_extract(w.rural, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS rural,
    TRY_CAST(regexp_extract(w.ever_conceived, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS ever_conceived,
    TRY_CAST(regexp_extract(w.illness_type, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS illness_type,
    TRY_CAST(regexp_extract(w.occupation_status, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS occupation_status,
    TRY_CAST(regexp_extract(w.highest_qualification, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS highest_qualification,
    TRY_CAST(regexp_extract(w.fp_method_used, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS fp_method_used,
    TRY_CAST(regexp_extract(w.willing_to_get_pregnant, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS willing_to_get_pregnant
  FROM woman_records w JOIN current_files f ON w.file_id = f.file_id
  WHERE f.state_code IN (8, 10, 18, 20, 21, 22, 23)
), finite AS (
  SELECT file_id, record_id, state_code, district_code, interviewed_at,
    CASE WHEN isfinite(age) THEN age END AS age,
    CASE WHEN isfinite(age_at_first_conception) THEN age_at_first_conception END AS age_at_first_conception,
    CASE WHEN isfinite(rural) THEN rural END AS rural,
    CASE WHEN isfinite(ever_conceived) THEN ever_conceived END AS ever_conceived,
    CASE WHEN isfinite(illness_type) THEN illness_type END AS illness_type,
    CASE WHEN isfinite(occupation_status) THEN occupation_status END AS occupation_status,
    CASE WHEN isfinite(highest_qualification) THEN highest_qualification END AS highest_qualification,
    CASE WHEN isfinite(fp_method_used) THEN fp_method_used END AS fp_method_used,
    CASE WHEN isfinite(willing_to_get_pregnant) THEN willing_to_get_pregnant END AS willing_to_get_pregnant
  FROM numbers
)
SELECT file_id, record_id, state_code,
  CASE state_code WHEN 8 THEN 'Rajasthan' WHEN 10 THEN 'Bihar' WHEN 18 THEN 'Assam'
    WHEN 20 THEN 'Jharkhand' WHEN 21 THEN 'Odisha' WHEN 22 THEN 'Chhattisgarh'
    WHEN 23 THEN 'Madhya Pradesh' END AS state,
  district_code,
  CASE WHEN rural = floor(rural) AND rural BETWEEN -2147483648 AND 2147483647 THEN CAST(rural AS INTEGER) END AS rural,
  age,
  CASE WHEN ever_conceived = floor(ever_conceived) AND ever_conceived BETWEEN -2147483648 AND 2147483647 THEN CAST(ever_conceived AS INTEGER) END AS ever_conceived,
  age_at_first_conception,
  CASE WHEN illness_type = floor(illness_type) AND illness_type BETWEEN -2147483648 AND 2147483647 THEN CAST(illness_type AS INTEGER) END AS illness_type,
  CASE WHEN occupation_status = floor(occupation_status) AND occupation_status BETWEEN -2147483648 AND 2147483647 THEN CAST(occupation_status AS INTEGER) END AS occupation_status,
  CASE WHEN highest_qualification = floor(highest_qualification) AND highest_qualification BETWEEN -2147483648 AND 2147483647 THEN CAST(highest_qualification AS INTEGER) END AS highest_qualification,
  CASE WHEN fp_method_used = floor(fp_method_used) AND fp_method_used BETWEEN -2147483648 AND 2147483647 THEN CAST(fp_method_used AS INTEGER) END AS fp_method_used,
  CASE WHEN willing_to_get_pregnant = floor(willing_to_get_pregnant) AND willing_to_get_pregnant BETWEEN -2147483648 AND 2147483647 THEN CAST(willing_to_get_pregnant AS INTEGER) END AS willing_to_get_pregnant,
  interviewed_at
FROM finite
