-- Record numbers that current data gives with differing answers.
WITH d AS (SELECT *, count(*) AS copies FROM ({{survey_ingest}}) AS ingest GROUP BY ALL)
SELECT record_id, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS lines,
  list_sort(list_distinct(list(file_id))) AS file_ids
FROM d GROUP BY record_id HAVING count(*) > 1
