-- Per labelled applicant: flagged latest-snapshot counts and min/max/mean/std
-- of eight monthly columns (infinite ratios kept, empty statistics as 0).
WITH snap AS (
  SELECT SK_ID_CURR, SK_ID_PREV,
    arg_max(NAME_CONTRACT_STATUS, MONTHS_BALANCE) FILTER (WHERE NAME_CONTRACT_STATUS IS NOT NULL) AS st,
    arg_max(SK_DPD, MONTHS_BALANCE) FILTER (WHERE SK_DPD IS NOT NULL) AS dpd,
    arg_max(SK_DPD_DEF, MONTHS_BALANCE) FILTER (WHERE SK_DPD_DEF IS NOT NULL) AS dpd_def,
    arg_max(CNT_INSTALMENT_FUTURE, MONTHS_BALANCE) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NOT NULL) AS fut
  FROM pos_cash_balance GROUP BY 1, 2
), counts AS (
  SELECT SK_ID_CURR,
    count(*) FILTER (WHERE st = 'Completed') AS COMPLETED_COUNT,
    count(*) FILTER (WHERE dpd_def > 0 AND fut > 0) AS OVERDUE_COUNT,
    count(*) FILTER (WHERE dpd > 0) AS DPD_FLAG_COUNT,
    count(*) FILTER (WHERE dpd_def > 0) AS DPD_DEF_FLAG_COUNT
  FROM snap GROUP BY 1
), m AS (
  SELECT SK_ID_CURR, CAST(MONTHS_BALANCE AS DOUBLE) AS MB, CNT_INSTALMENT AS CI, CNT_INSTALMENT_FUTURE AS CF,
    CAST(SK_DPD AS DOUBLE) AS D, CAST(SK_DPD_DEF AS DOUBLE) AS DD, CAST(SK_DPD - SK_DPD_DEF AS DOUBLE) AS DPD,
    CASE WHEN CNT_INSTALMENT = 0 THEN CASE WHEN SK_DPD > 0 THEN 'inf'::DOUBLE WHEN SK_DPD < 0 THEN '-inf'::DOUBLE END
         ELSE SK_DPD / CNT_INSTALMENT END AS R1,
    CASE WHEN CNT_INSTALMENT = 0 THEN CASE WHEN SK_DPD_DEF > 0 THEN 'inf'::DOUBLE WHEN SK_DPD_DEF < 0 THEN '-inf'::DOUBLE END
         ELSE SK_DPD_DEF / CNT_INSTALMENT END AS R2
  FROM pos_cash_balance
), s AS (
  SELECT SK_ID_CURR,
    min(MB) a1, max(MB) a2, avg(MB) a3, stddev_samp(MB) a4,
    min(CI) b1, max(CI) b2, avg(CI) b3, stddev_samp(CI) b4,
    min(CF) c1, max(CF) c2, avg(CF) c3, stddev_samp(CF) c4,
    min(D) d1, max(D) d2, avg(D) d3, stddev_samp(D) d4,
    min(DD) e1, max(DD) e2, avg(DD) e3, stddev_samp(DD) e4,
    min(DPD) f1, max(DPD) f2, avg(DPD) f3, stddev_samp(DPD) f4,
    min(R1) g1, max(R1) g2, avg(R1) g3, stddev_samp(R1) g4,
    min(R2) h1, max(R2) h2, avg(R2) h3, stddev_samp(R2) h4
  FROM m GROUP BY 1
)
SELECT a.SK_ID_CURR, a.TARGET, c.COMPLETED_COUNT, c.OVERDUE_COUNT, c.DPD_FLAG_COUNT, c.DPD_DEF_FLAG_COUNT,
  coalesce(a1, 0) AS MONTHS_BALANCE_MIN, coalesce(a2, 0) AS MONTHS_BALANCE_MAX, coalesce(a3, 0) AS MONTHS_BALANCE_MEAN, coalesce(CASE WHEN isnan(a4) THEN NULL ELSE a4 END, 0) AS MONTHS_BALANCE_STD,
  coalesce(b1, 0) AS CNT_INSTALMENT_MIN, coalesce(b2, 0) AS CNT_INSTALMENT_MAX, coalesce(b3, 0) AS CNT_INSTALMENT_MEAN, coalesce(CASE WHEN isnan(b4) THEN NULL ELSE b4 END, 0) AS CNT_INSTALMENT_STD,
  coalesce(c1, 0) AS CNT_INSTALMENT_FUTURE_MIN, coalesce(c2, 0) AS CNT_INSTALMENT_FUTURE_MAX, coalesce(c3, 0) AS CNT_INSTALMENT_FUTURE_MEAN, coalesce(CASE WHEN isnan(c4) THEN NULL ELSE c4 END, 0) AS CNT_INSTALMENT_FUTURE_STD,
  coalesce(d1, 0) AS SK_DPD_MIN, coalesce(d2, 0) AS SK_DPD_MAX, coalesce(d3, 0) AS SK_DPD_MEAN, coalesce(CASE WHEN isnan(d4) THEN NULL ELSE d4 END, 0) AS SK_DPD_STD,
  coalesce(e1, 0) AS SK_DPD_DEF_MIN, coalesce(e2, 0) AS SK_DPD_DEF_MAX, coalesce(e3, 0) AS SK_DPD_DEF_MEAN, coalesce(CASE WHEN isnan(e4) THEN NULL ELSE e4 END, 0) AS SK_DPD_DEF_STD,
  coalesce(f1, 0) AS DPD_MIN, coalesce(f2, 0) AS DPD_MAX, coalesce(f3, 0) AS DPD_MEAN, coalesce(CASE WHEN isnan(f4) THEN NULL ELSE f4 END, 0) AS DPD_STD,
  coalesce(g1, 0) AS OVERDUE_RATIO_MIN, coalesce(g2, 0) AS OVERDUE_RATIO_MAX, coalesce(CASE WHEN isnan(g3) THEN NULL ELSE g3 END, 0) AS OVERDUE_RATIO_MEAN, coalesce(CASE WHEN isnan(g4) THEN NULL ELSE g4 END, 0) AS OVERDUE_RATIO_STD,
  coalesce(h1, 0) AS OVERDUE_DEF_RATIO_MIN, coalesce(h2, 0) AS OVERDUE_DEF_RATIO_MAX, coalesce(CASE WHEN isnan(h3) THEN NULL ELSE h3 END, 0) AS OVERDUE_DEF_RATIO_MEAN, coalesce(CASE WHEN isnan(h4) THEN NULL ELSE h4 END, 0) AS OVERDUE_DEF_RATIO_STD
FROM application_train a JOIN counts c ON a.SK_ID_CURR = c.SK_ID_CURR JOIN s ON a.SK_ID_CURR = s.SK_ID_CURR
WHERE a.TARGET IS NOT NULL
