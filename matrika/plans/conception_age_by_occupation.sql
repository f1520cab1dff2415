-- Mean age at first conception per occupation code, per report state.
SELECT state, occupation_status AS code, count(*) AS n, avg(age_at_first_conception) AS mean_age
FROM ({{survey_ingest}}) AS ingest
WHERE age_at_first_conception IS NOT NULL AND age_at_first_conception <> 0
GROUP BY state, occupation_status
