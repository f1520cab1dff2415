-- Distinct typed survey rows with how many times each was delivered.
SELECT *, count(*) AS copies FROM ({{survey_ingest}}) AS ingest GROUP BY ALL
