-- Sample variance of numeric card-month columns and the 0.1 threshold.
WITH l AS (
  UNPIVOT (SELECT * EXCLUDE (SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_STATUS) FROM credit_card_balance)
  ON COLUMNS(*) INTO NAME column_name VALUE x
)
SELECT column_name, var_samp(x) AS variance,
       CASE WHEN var_samp(x) < 0.1 THEN 1 ELSE 0 END AS dropped
FROM l GROUP BY column_name
