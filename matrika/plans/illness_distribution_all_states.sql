-- Women per illness type 0 to 9, across all report states.
WITH ingest AS ({{survey_ingest}}),
codebook AS (SELECT * FROM (VALUES (0, 'No Illness'), (1, 'Diarrhoea'), (2, 'Dysentery'), (3, 'Acute Respiratory Infection'),
    (4, 'Jaundice with Fever'), (5, 'Fever with chill/rigors (Malaria etc.)'),
    (6, 'Fever of Short Duration with Rashes'), (7, 'Other Types of Fever'),
    (8, 'Reproductive Tract Infection (RTI)'), (9, 'Others')) AS t(code, label)),
counts AS (SELECT illness_type AS code, count(*) AS n FROM ingest GROUP BY illness_type)
SELECT c.code, c.label, CAST(coalesce(k.n, 0) AS BIGINT) AS n,
  coalesce(k.n, 0) / NULLIF(sum(coalesce(k.n, 0)) OVER (), 0) AS share
FROM codebook c LEFT JOIN counts k ON k.code = c.code
WHERE EXISTS (SELECT 1 FROM ingest)
