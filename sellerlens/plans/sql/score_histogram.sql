WITH b AS (SELECT * FROM applications a LEFT JOIN loan_outcomes o ON a.application_id = o.id),
v AS (SELECT 'score' AS score_type, CAST(score AS DOUBLE) AS v FROM b WHERE score IS NOT NULL
      UNION ALL SELECT 'ext_score', ext_score FROM b WHERE ext_score IS NOT NULL),
m AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
c AS (SELECT score_type, CAST(CASE WHEN m.hi = m.lo THEN 0 ELSE least(floor((v - m.lo) / ((m.hi - m.lo) / 100.0)), 99) END AS INTEGER) AS bin,
             count(*) AS n FROM v, m GROUP BY 1, 2),
g AS (SELECT t.score_type, CAST(r.bin AS INTEGER) AS bin FROM (VALUES ('score'), ('ext_score')) t(score_type), range(0, 100) r(bin))
SELECT g.score_type, g.bin, m.lo + g.bin * ((m.hi - m.lo) / 100.0) AS bin_lower, m.lo + (g.bin + 1) * ((m.hi - m.lo) / 100.0) AS bin_upper,
       coalesce(c.n, 0) AS count
FROM g CROSS JOIN m LEFT JOIN c ON c.score_type = g.score_type AND c.bin = g.bin
