-- Mean age per willingness code, across all report states.
SELECT k.code, c.label, k.n, k.mean_age
FROM (
  SELECT willing_to_get_pregnant AS code, count(*) AS n, avg(age) AS mean_age
  FROM ({{survey_ingest}}) AS ingest
  WHERE willing_to_get_pregnant IS NOT NULL AND willing_to_get_pregnant <> 0
    AND age IS NOT NULL AND age <> 0
  GROUP BY willing_to_get_pregnant
) AS k
LEFT JOIN (SELECT code AS c_code, label FROM (VALUES (1, 'Now'), (2, 'Later-Within 2 Years'), (3, 'Later-2 years or more'),
    (4, 'Do not want more children')) AS t(code, label)) AS c ON c.c_code = k.code
