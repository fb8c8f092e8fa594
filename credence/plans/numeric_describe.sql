-- Count, mean, deviation, min, exact quartiles, max of numeric POS columns.
WITH l AS (
  UNPIVOT (SELECT CAST(SK_ID_PREV AS DOUBLE) AS SK_ID_PREV, CAST(SK_ID_CURR AS DOUBLE) AS SK_ID_CURR,
                  CAST(MONTHS_BALANCE AS DOUBLE) AS MONTHS_BALANCE, CNT_INSTALMENT, CNT_INSTALMENT_FUTURE,
                  CAST(SK_DPD AS DOUBLE) AS SK_DPD, CAST(SK_DPD_DEF AS DOUBLE) AS SK_DPD_DEF
           FROM pos_cash_balance)
  ON COLUMNS(*) INTO NAME column_name VALUE x
)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM l GROUP BY column_name
