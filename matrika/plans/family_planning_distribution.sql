-- Women per observed family-planning method, per report state.
WITH counts AS (
  SELECT state, fp_method_used AS code, count(*) AS n
  FROM ({{survey_ingest}}) AS ingest
  WHERE fp_method_used IS NOT NULL
  GROUP BY state, fp_method_used
)
SELECT state, k.code, c.label, k.n, k.n / sum(k.n) OVER (PARTITION BY state) AS share
FROM counts k LEFT JOIN (SELECT code AS c_code, label FROM (VALUES (1, 'Modern Method-Tubectomy'), (2, 'Modern Method- Vasectomy'),
    (3, 'Modern Method-Copper T/IUD'), (4, 'Modern Method-Pills, Daily'),
    (5, 'Modern Method- Pills, Weekly'), (6, 'Modern Method-Emergency Contraceptive Pill'),
    (7, 'Modern Method- Condom/Nirodh'), (8, 'Modern Method- Other'),
    (9, 'Traditional Method-Contraceptive Herbs'), (10, 'Traditional Method- Rhythm/periodic abstinence'),
    (11, 'Traditional Method- Withdrawal'), (12, 'Traditional Method- Lactational Amenorrhoea Method'),
    (13, 'Traditional Method- Other')) AS t(code, label)) AS c ON c_code = k.code
