-- Quartiles, 1.5 IQR whiskers and outliers of latest-snapshot POS columns by label.
WITH snap AS (
  SELECT SK_ID_CURR, SK_ID_PREV, max(MONTHS_BALANCE) AS MONTHS_BALANCE,
    arg_max(CNT_INSTALMENT, MONTHS_BALANCE) FILTER (WHERE CNT_INSTALMENT IS NOT NULL) AS CNT_INSTALMENT,
    arg_max(CNT_INSTALMENT_FUTURE, MONTHS_BALANCE) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NOT NULL) AS CNT_INSTALMENT_FUTURE,
    arg_max(SK_DPD, MONTHS_BALANCE) FILTER (WHERE SK_DPD IS NOT NULL) AS SK_DPD,
    arg_max(SK_DPD_DEF, MONTHS_BALANCE) FILTER (WHERE SK_DPD_DEF IS NOT NULL) AS SK_DPD_DEF
  FROM pos_cash_balance GROUP BY 1, 2
), l AS (
  UNPIVOT (SELECT a.TARGET, CAST(s.MONTHS_BALANCE AS DOUBLE) AS MONTHS_BALANCE, s.CNT_INSTALMENT,
                  s.CNT_INSTALMENT_FUTURE, CAST(s.SK_DPD AS DOUBLE) AS SK_DPD, CAST(s.SK_DPD_DEF AS DOUBLE) AS SK_DPD_DEF
           FROM snap s JOIN application_train a USING (SK_ID_CURR) WHERE a.TARGET IS NOT NULL)
  ON COLUMNS(* EXCLUDE (TARGET)) INTO NAME column_name VALUE x
), q AS (
  SELECT column_name, TARGET, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3 FROM l GROUP BY 1, 2
)
SELECT q.column_name, q.TARGET, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN l ON q.column_name = l.column_name AND q.TARGET = l.TARGET
GROUP BY 1, 2, 3, 4, 5
