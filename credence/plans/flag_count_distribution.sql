-- Loans by their applicant's count of flagged latest snapshots.
WITH snap AS (
  SELECT SK_ID_CURR, SK_ID_PREV,
    arg_max(NAME_CONTRACT_STATUS, MONTHS_BALANCE) FILTER (WHERE NAME_CONTRACT_STATUS IS NOT NULL) AS st,
    arg_max(SK_DPD, MONTHS_BALANCE) FILTER (WHERE SK_DPD IS NOT NULL) AS dpd,
    arg_max(SK_DPD_DEF, MONTHS_BALANCE) FILTER (WHERE SK_DPD_DEF IS NOT NULL) AS dpd_def,
    arg_max(CNT_INSTALMENT_FUTURE, MONTHS_BALANCE) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NOT NULL) AS fut
  FROM pos_cash_balance GROUP BY 1, 2
), f AS (
  SELECT SK_ID_CURR,
    CASE WHEN st = 'Completed' THEN 1 ELSE 0 END AS c,
    CASE WHEN dpd_def > 0 AND fut > 0 THEN 1 ELSE 0 END AS o,
    CASE WHEN dpd > 0 THEN 1 ELSE 0 END AS d,
    CASE WHEN dpd_def > 0 THEN 1 ELSE 0 END AS dd
  FROM snap
), per AS (
  SELECT SK_ID_CURR, count(*) AS n, sum(c) AS c, sum(o) AS o, sum(d) AS d, sum(dd) AS dd FROM f GROUP BY 1
)
SELECT 'COMPLETED' AS measure, c AS count_value, sum(n) AS loans FROM per GROUP BY 2
UNION ALL SELECT 'OVERDUE', o, sum(n) FROM per GROUP BY 2
UNION ALL SELECT 'DPD', d, sum(n) FROM per GROUP BY 2
UNION ALL SELECT 'DPD_DEF', dd, sum(n) FROM per GROUP BY 2
