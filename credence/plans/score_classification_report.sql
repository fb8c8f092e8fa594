-- Per-class precision/recall/F1, accuracy and averages for 1 - EXT_SOURCE_2 >= 0.5.
WITH r AS (
  SELECT TARGET AS y, CASE WHEN 1 - EXT_SOURCE_2 >= 0.5 THEN 1 ELSE 0 END AS p
  FROM application_train WHERE TARGET IS NOT NULL AND EXT_SOURCE_2 IS NOT NULL
), k AS (
  SELECT c AS cls,
    count(*) FILTER (WHERE y = c AND p = c) AS tp, count(*) FILTER (WHERE p = c) AS pred,
    count(*) FILTER (WHERE y = c) AS support
  FROM r, (VALUES (0), (1)) v(c) GROUP BY c
), m AS (
  SELECT cls, CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS prec,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rec, support FROM k
), f AS (
  SELECT cls, prec, rec, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1, support FROM m
), t AS (SELECT sum(support) AS n, sum(CASE WHEN cls = 0 THEN 0 ELSE 0 END) AS z FROM f),
acc AS (SELECT (SELECT sum(tp) FROM k) / (SELECT count(*) FROM r) AS a)
SELECT CAST(cls AS VARCHAR) AS label, prec AS precision, rec AS recall, f1, support FROM f
UNION ALL SELECT 'accuracy', a, a, a, (SELECT count(*) FROM r) FROM acc
UNION ALL SELECT 'macro avg', avg(prec), avg(rec), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(prec * support) / sum(support), sum(rec * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
