-- Women who have conceived and who never have, across all report states.
WITH ingest AS ({{survey_ingest}}),
codebook AS (SELECT * FROM (VALUES (1, 'Conceived'), (2, 'Never conceived')) AS t(code, label)),
counts AS (SELECT ever_conceived AS code, count(*) AS n FROM ingest GROUP BY ever_conceived)
SELECT c.code, c.label, CAST(coalesce(k.n, 0) AS BIGINT) AS n,
  coalesce(k.n, 0) / NULLIF(sum(coalesce(k.n, 0)) OVER (), 0) AS share
FROM codebook c LEFT JOIN counts k ON k.code = c.code
WHERE EXISTS (SELECT 1 FROM ingest)
