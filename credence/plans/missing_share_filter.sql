-- Missing share of every column of earlier applications (threshold 0.5).
WITH l AS (
  UNPIVOT (SELECT COLUMNS(lambda c: c <> 'SK_ID_PREV') IS NULL FROM previous_application)
  ON COLUMNS(*) INTO NAME column_name VALUE m
)
SELECT column_name, avg(CAST(m AS DOUBLE)) AS missing_share,
       CASE WHEN avg(CAST(m AS DOUBLE)) > 0.5 THEN 1 ELSE 0 END AS dropped
FROM l GROUP BY column_name
