-- Round-robin fold sizes per class, filled by ascending id within class.
WITH lab AS (SELECT SK_ID_CURR, TARGET FROM application_train WHERE TARGET IS NOT NULL),
n AS (SELECT count(*) FILTER (WHERE TARGET = 0) AS n0, count(*) AS n FROM lab),
pos AS (SELECT j, CASE WHEN j < n0 THEN 0 ELSE 1 END AS cls, j % 5 AS fold FROM n, range(0, n.n) AS r(j)),
sizes AS (SELECT cls, fold, count(*) AS size FROM pos GROUP BY 1, 2),
bounds AS (SELECT cls, fold, sum(size) OVER (PARTITION BY cls ORDER BY fold) AS upto FROM sizes),
ranked AS (SELECT SK_ID_CURR, TARGET, row_number() OVER (PARTITION BY TARGET ORDER BY SK_ID_CURR) - 1 AS rk FROM lab)
SELECT SK_ID_CURR, TARGET,
       CAST((SELECT min(fold) FROM bounds b WHERE b.cls = ranked.TARGET AND ranked.rk < b.upto) AS INTEGER) AS fold
FROM ranked
