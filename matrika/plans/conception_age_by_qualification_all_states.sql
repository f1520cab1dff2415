-- Mean age at first conception per qualification code, across all report states.
SELECT highest_qualification AS code, count(*) AS n, avg(age_at_first_conception) AS mean_age
FROM ({{survey_ingest}}) AS ingest
WHERE age_at_first_conception IS NOT NULL AND age_at_first_conception <> 0
GROUP BY highest_qualification
