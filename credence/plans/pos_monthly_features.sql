-- Per distinct loan month; infinite overdue ratios capped at the table's
-- largest (or smallest) finite value.
WITH d AS (SELECT DISTINCT * FROM pos_cash_balance),
r AS (
  SELECT *,
    CASE WHEN CNT_INSTALMENT = 0 THEN CASE WHEN SK_DPD > 0 THEN 'inf'::DOUBLE WHEN SK_DPD < 0 THEN '-inf'::DOUBLE END
         ELSE SK_DPD / CNT_INSTALMENT END AS o1,
    CASE WHEN CNT_INSTALMENT = 0 THEN CASE WHEN SK_DPD_DEF > 0 THEN 'inf'::DOUBLE WHEN SK_DPD_DEF < 0 THEN '-inf'::DOUBLE END
         ELSE SK_DPD_DEF / CNT_INSTALMENT END AS o2
  FROM d
), ext AS (
  SELECT max(CASE WHEN isfinite(o1) THEN o1 END) AS hi1, min(CASE WHEN isfinite(o1) THEN o1 END) AS lo1,
         max(CASE WHEN isfinite(o2) THEN o2 END) AS hi2, min(CASE WHEN isfinite(o2) THEN o2 END) AS lo2
  FROM r
)
SELECT SK_ID_PREV, MONTHS_BALANCE, SK_ID_CURR,
       CNT_INSTALMENT - CNT_INSTALMENT_FUTURE AS CNT_INSTALMENT_DIFF,
       SK_DPD - SK_DPD_DEF AS DPD,
       CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END AS DPD_FLAG,
       CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END AS DPD_DEF_FLAG,
       CASE WHEN o1 = 'inf'::DOUBLE THEN hi1 WHEN o1 = '-inf'::DOUBLE THEN lo1 ELSE o1 END AS OVERDUE_RATIO,
       CASE WHEN o2 = 'inf'::DOUBLE THEN hi2 WHEN o2 = '-inf'::DOUBLE THEN lo2 ELSE o2 END AS OVERDUE_DEF_RATIO
FROM r, ext
