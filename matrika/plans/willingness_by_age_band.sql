-- Willingness codes 1 to 4 within five-year age bands, across all report states.
WITH banded AS (
  SELECT willing_to_get_pregnant AS code,
    CASE WHEN floor(age) >= 15 AND floor(age) < 50
      THEN CAST(CAST(15 + 5 * floor((floor(age) - 15) / 5) AS INTEGER) AS VARCHAR) || '-' ||
           CAST(CAST(19 + 5 * floor((floor(age) - 15) / 5) AS INTEGER) AS VARCHAR)
      ELSE 'other' END AS age_band
  FROM ({{survey_ingest}}) AS ingest
  WHERE willing_to_get_pregnant BETWEEN 1 AND 4 AND age IS NOT NULL
),
bands AS (SELECT DISTINCT age_band FROM banded),
counts AS (SELECT age_band, code, count(*) AS n FROM banded GROUP BY ALL)
SELECT b.age_band, c.code, c.label, CAST(coalesce(k.n, 0) AS BIGINT) AS n,
  coalesce(k.n, 0) / sum(coalesce(k.n, 0)) OVER (PARTITION BY b.age_band) AS share
FROM bands b CROSS JOIN (VALUES (1, 'Now'), (2, 'Later-Within 2 Years'), (3, 'Later-2 years or more'),
    (4, 'Do not want more children')) AS c(code, label)
LEFT JOIN counts k ON k.age_band = b.age_band AND k.code = c.code
