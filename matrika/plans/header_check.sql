-- Each delivered file's header checked for the columns the analyses need.
WITH names AS (
  SELECT file_id, list_transform(string_split(header, ','), lambda x: trim(x)) AS names FROM survey_files
)
SELECT file_id,
  list_sort(list_filter(['record_id', 'age', 'ever_conceived', 'age_at_first_conception', 'illness_type',
    'occupation_status', 'highest_qualification', 'fp_method_used', 'willing_to_get_pregnant'],
    lambda r: NOT list_contains(names, r))) AS missing_required,
  list_sort(list_distinct(list_filter(names, lambda x: len(list_filter(names, lambda y: y = x)) > 1))) AS repeated_names,
  list_contains(names, 'state') AS has_state,
  len(list_filter(['record_id', 'age', 'ever_conceived', 'age_at_first_conception', 'illness_type',
    'occupation_status', 'highest_qualification', 'fp_method_used', 'willing_to_get_pregnant'],
    lambda r: NOT list_contains(names, r))) = 0
  AND len(list_distinct(list_filter(names, lambda x: len(list_filter(names, lambda y: y = x)) > 1))) = 0 AS usable
FROM names
