-- Women who have conceived and who never have, per report state, with shares.
WITH ingest AS ({{survey_ingest}}),
groups AS (SELECT DISTINCT state FROM ingest),
codebook AS (SELECT * FROM (VALUES (1, 'Conceived'), (2, 'Never conceived')) AS t(code, label)),
counts AS (
  SELECT state, ever_conceived AS code, count(*) AS n FROM ingest GROUP BY state, ever_conceived
)
SELECT g.state, c.code, c.label, CAST(coalesce(k.n, 0) AS BIGINT) AS n,
  coalesce(k.n, 0) / NULLIF(sum(coalesce(k.n, 0)) OVER (PARTITION BY g.state), 0) AS share
FROM groups g CROSS JOIN codebook c
LEFT JOIN counts k ON k.state = g.state AND k.code = c.code
