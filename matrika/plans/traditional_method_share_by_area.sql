-- Users of a listed family-planning method and how many use a traditional one,
-- per report state and area.
SELECT state,
  CASE rural WHEN 1 THEN 'rural' WHEN 2 THEN 'urban' END AS area,
  count(*) AS users,
  count(*) FILTER (WHERE fp_method_used BETWEEN 9 AND 13) AS traditional,
  count(*) FILTER (WHERE fp_method_used BETWEEN 9 AND 13) / count(*) AS traditional_share
FROM ({{survey_ingest}}) AS ingest
WHERE fp_method_used BETWEEN 1 AND 13
GROUP BY ALL
