-- Per distinct card month; IEEE division and increase flags against the
-- card's previous month.
WITH d AS (SELECT DISTINCT * FROM credit_card_balance),
s AS (
  SELECT *,
    coalesce(AMT_DRAWINGS_CURRENT, 0) + coalesce(AMT_DRAWINGS_ATM_CURRENT, 0)
      + coalesce(AMT_DRAWINGS_POS_CURRENT, 0) + coalesce(AMT_DRAWINGS_OTHER_CURRENT, 0) AS sa,
    coalesce(CNT_DRAWINGS_CURRENT, 0) + coalesce(CNT_DRAWINGS_ATM_CURRENT, 0)
      + coalesce(CNT_DRAWINGS_POS_CURRENT, 0) + coalesce(CNT_DRAWINGS_OTHER_CURRENT, 0) AS sc,
    lag(AMT_BALANCE) OVER o AS pb, lag(AMT_DRAWINGS_CURRENT) OVER o AS pd,
    lag(CNT_DRAWINGS_CURRENT) OVER o AS pc
  FROM d WINDOW o AS (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE)
)
SELECT SK_ID_PREV, MONTHS_BALANCE, SK_ID_CURR,
  CASE WHEN AMT_CREDIT_LIMIT_ACTUAL = 0 THEN CASE WHEN AMT_BALANCE > 0 THEN 'inf'::DOUBLE WHEN AMT_BALANCE < 0 THEN '-inf'::DOUBLE END
       ELSE AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL END AS UTILIZATION_RATE,
  CASE WHEN AMT_INST_MIN_REGULARITY = 0 THEN CASE WHEN AMT_PAYMENT_CURRENT > 0 THEN 'inf'::DOUBLE WHEN AMT_PAYMENT_CURRENT < 0 THEN '-inf'::DOUBLE END
       ELSE AMT_PAYMENT_CURRENT / AMT_INST_MIN_REGULARITY END AS RATE_OF_PAYBACK,
  CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END AS DPD_FLAG,
  CASE WHEN AMT_PAYMENT_CURRENT = AMT_INST_MIN_REGULARITY THEN 1 ELSE 0 END AS MINIMUM_PAYMENTS_ONLY,
  CASE WHEN AMT_BALANCE > AMT_CREDIT_LIMIT_ACTUAL THEN 1 ELSE 0 END AS OVERLIMIT_FLAG,
  CASE WHEN AMT_BALANCE > pb THEN 1 ELSE 0 END AS INCREASING_DEBT_LOAD,
  CASE WHEN AMT_DRAWINGS_CURRENT > pd THEN 1 ELSE 0 END AS CHANGES_IN_SPENDING_PATTERNS,
  CASE WHEN CNT_DRAWINGS_CURRENT > pc THEN 1 ELSE 0 END AS RAPID_ACCOUNT_TURNOVER,
  sa AS SUM_ALL_AMT_DRAWINGS, sc AS SUM_ALL_CNT_DRAWINGS,
  CASE WHEN sc = 0 THEN CASE WHEN sa > 0 THEN 'inf'::DOUBLE WHEN sa < 0 THEN '-inf'::DOUBLE END
       ELSE sa / sc END AS RATIO_ALL_AMT_DRAWINGS_TO_ALL_CNT_DRAWINGS
FROM s
