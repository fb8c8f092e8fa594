-- Per payment row with per-loan lag, trailing-mean and running-total
-- features in due order.
WITH w AS (
  SELECT *,
    lag(NUM_INSTALMENT_VERSION) OVER o AS prev_version,
    lag(DAYS_ENTRY_PAYMENT) OVER o AS prev_entry,
    count(AMT_PAYMENT) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3,
    avg(AMT_PAYMENT) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS m3,
    sum(AMT_PAYMENT) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM installments_payments
  WINDOW o AS (PARTITION BY SK_ID_PREV ORDER BY DAYS_INSTALMENT, NUM_INSTALMENT_NUMBER,
               DAYS_ENTRY_PAYMENT NULLS LAST, AMT_PAYMENT NULLS LAST, NUM_INSTALMENT_VERSION,
               AMT_INSTALMENT)
)
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT,
       AMT_PAYMENT, NUM_INSTALMENT_VERSION, AMT_INSTALMENT,
       DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS TIMING_DIFF,
       AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF,
       AMT_PAYMENT / NULLIF(AMT_INSTALMENT, 0) AS PAYMENT_RATIO,
       CASE WHEN DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT THEN 1 ELSE 0 END AS DUE_FLAG,
       coalesce(NUM_INSTALMENT_VERSION - prev_version, 0) AS VERSION_CHANGE,
       coalesce(DAYS_ENTRY_PAYMENT - prev_entry, 0) AS PAYMENT_REGULARITY,
       CASE WHEN n3 = 3 THEN m3 ELSE 0 END AS MOVING_AVG_PAYMENT,
       CASE WHEN AMT_PAYMENT IS NOT NULL THEN run ELSE 0 END AS TOTAL_PAID_SO_FAR
FROM w
