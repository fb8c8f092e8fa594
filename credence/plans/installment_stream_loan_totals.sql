-- Per-loan totals over the whole payment table.
WITH due AS (
  SELECT SK_ID_PREV, sum(AMT_INSTALMENT) AS total_due FROM (
    SELECT DISTINCT SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT
    FROM installments_payments) GROUP BY 1
)
SELECT p.SK_ID_PREV, min(SK_ID_CURR) AS SK_ID_CURR, count(*) AS payment_rows,
       coalesce(any_value(due.total_due), 0) AS total_due, coalesce(sum(AMT_PAYMENT), 0) AS total_paid,
       count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS late_payments,
       max(DAYS_ENTRY_PAYMENT) AS last_entry_day
FROM installments_payments p LEFT JOIN due ON p.SK_ID_PREV = due.SK_ID_PREV
GROUP BY p.SK_ID_PREV
