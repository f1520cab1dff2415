-- The five per-state analyses in one long table.
WITH ingest AS ({{survey_ingest}}),
states AS (SELECT DISTINCT state FROM ingest),
conception AS (
  SELECT s.state, c.code, c.label, CAST(coalesce(k.n, 0) AS BIGINT) AS n,
    coalesce(k.n, 0) / NULLIF(sum(coalesce(k.n, 0)) OVER (PARTITION BY s.state), 0) AS share
  FROM states s CROSS JOIN (VALUES (1, 'Conceived'), (2, 'Never conceived')) AS c(code, label)
  LEFT JOIN (SELECT state, ever_conceived AS code, count(*) AS n FROM ingest GROUP BY ALL) k
    ON k.state = s.state AND k.code = c.code
),
illness AS (
  SELECT s.state, c.code, c.label, CAST(coalesce(k.n, 0) AS BIGINT) AS n,
    coalesce(k.n, 0) / NULLIF(sum(coalesce(k.n, 0)) OVER (PARTITION BY s.state), 0) AS share
  FROM states s CROSS JOIN (VALUES (0, 'No Illness'), (1, 'Diarrhoea'), (2, 'Dysentery'),
    (3, 'Acute Respiratory Infection'), (4, 'Jaundice with Fever'),
    (5, 'Fever with chill/rigors (Malaria etc.)'), (6, 'Fever of Short Duration with Rashes'),
    (7, 'Other Types of Fever'), (8, 'Reproductive Tract Infection (RTI)'), (9, 'Others')) AS c(code, label)
  LEFT JOIN (SELECT state, illness_type AS code, count(*) AS n FROM ingest GROUP BY ALL) k
    ON k.state = s.state AND k.code = c.code
),
fp AS (
  SELECT state, fp_method_used AS code, count(*) AS n FROM ingest
  WHERE fp_method_used IS NOT NULL GROUP BY ALL
)
SELECT 'conception_distribution' AS analysis, state, code, label, n, share, CAST(NULL AS DOUBLE) AS mean_age FROM conception
UNION ALL
SELECT 'illness_distribution', state, code, label, n, share, NULL FROM illness
UNION ALL
SELECT 'conception_age_by_occupation', state, occupation_status, NULL, count(*), NULL, avg(age_at_first_conception)
FROM ingest WHERE age_at_first_conception IS NOT NULL AND age_at_first_conception <> 0 GROUP BY state, occupation_status
UNION ALL
SELECT 'conception_age_by_qualification', state, highest_qualification, NULL, count(*), NULL, avg(age_at_first_conception)
FROM ingest WHERE age_at_first_conception IS NOT NULL AND age_at_first_conception <> 0 GROUP BY state, highest_qualification
UNION ALL
SELECT 'family_planning_distribution', f.state, f.code, l.label, f.n,
  f.n / sum(f.n) OVER (PARTITION BY f.state), NULL
FROM fp f LEFT JOIN (VALUES (1, 'Modern Method-Tubectomy'), (2, 'Modern Method- Vasectomy'),
    (3, 'Modern Method-Copper T/IUD'), (4, 'Modern Method-Pills, Daily'),
    (5, 'Modern Method- Pills, Weekly'), (6, 'Modern Method-Emergency Contraceptive Pill'),
    (7, 'Modern Method- Condom/Nirodh'), (8, 'Modern Method- Other'),
    (9, 'Traditional Method-Contraceptive Herbs'), (10, 'Traditional Method- Rhythm/periodic abstinence'),
    (11, 'Traditional Method- Withdrawal'), (12, 'Traditional Method- Lactational Amenorrhoea Method'),
    (13, 'Traditional Method- Other')) AS l(code, label) ON l.code = f.code
