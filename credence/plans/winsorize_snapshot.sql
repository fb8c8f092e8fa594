-- Latest-snapshot columns of labelled applicants with variance > 0.1,
-- clipped to their 1st and 99th percentiles; missing stays missing.
-- (Missing values ride through the unpivot as NaN.)
WITH snap AS (
  SELECT SK_ID_CURR, SK_ID_PREV, max(MONTHS_BALANCE) AS MONTHS_BALANCE,
    arg_max(CNT_INSTALMENT, MONTHS_BALANCE) FILTER (WHERE CNT_INSTALMENT IS NOT NULL) AS CNT_INSTALMENT,
    arg_max(CNT_INSTALMENT_FUTURE, MONTHS_BALANCE) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NOT NULL) AS CNT_INSTALMENT_FUTURE,
    arg_max(SK_DPD, MONTHS_BALANCE) FILTER (WHERE SK_DPD IS NOT NULL) AS SK_DPD,
    arg_max(SK_DPD_DEF, MONTHS_BALANCE) FILTER (WHERE SK_DPD_DEF IS NOT NULL) AS SK_DPD_DEF
  FROM pos_cash_balance GROUP BY 1, 2
), l0 AS (
  UNPIVOT (SELECT s.SK_ID_PREV,
                  coalesce(CAST(s.MONTHS_BALANCE AS DOUBLE), 'NaN'::DOUBLE) AS MONTHS_BALANCE,
                  coalesce(s.CNT_INSTALMENT, 'NaN'::DOUBLE) AS CNT_INSTALMENT,
                  coalesce(s.CNT_INSTALMENT_FUTURE, 'NaN'::DOUBLE) AS CNT_INSTALMENT_FUTURE,
                  coalesce(CAST(s.SK_DPD AS DOUBLE), 'NaN'::DOUBLE) AS SK_DPD,
                  coalesce(CAST(s.SK_DPD_DEF AS DOUBLE), 'NaN'::DOUBLE) AS SK_DPD_DEF
           FROM snap s JOIN application_train a USING (SK_ID_CURR) WHERE a.TARGET IS NOT NULL)
  ON COLUMNS(* EXCLUDE (SK_ID_PREV)) INTO NAME column_name VALUE x
), l AS (SELECT SK_ID_PREV, column_name, CASE WHEN isnan(x) THEN NULL ELSE x END AS x FROM l0),
b AS (
  SELECT column_name, quantile_cont(x, 0.01) AS lo, quantile_cont(x, 0.99) AS hi
  FROM l GROUP BY 1 HAVING var_samp(x) > 0.1
)
SELECT l.SK_ID_PREV, l.column_name, CASE WHEN x IS NULL THEN NULL ELSE least(greatest(x, lo), hi) END AS value
FROM l JOIN b USING (column_name)
