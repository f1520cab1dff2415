-- Every raw value of each coded column with its number of rows.
SELECT column_name, value, count(*) AS n FROM (
  SELECT 'state' AS column_name, state AS value FROM woman_records
  UNION ALL SELECT 'rural', rural FROM woman_records
  UNION ALL SELECT 'marital_status', marital_status FROM woman_records
  UNION ALL SELECT 'ever_conceived', ever_conceived FROM woman_records
  UNION ALL SELECT 'illness_type', illness_type FROM woman_records
  UNION ALL SELECT 'occupation_status', occupation_status FROM woman_records
  UNION ALL SELECT 'highest_qualification', highest_qualification FROM woman_records
  UNION ALL SELECT 'fp_method_used', fp_method_used FROM woman_records
  UNION ALL SELECT 'willing_to_get_pregnant', willing_to_get_pregnant FROM woman_records
) GROUP BY ALL
