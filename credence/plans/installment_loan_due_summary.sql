-- Per loan payment statistics; first and last in due order.
SELECT SK_ID_PREV, min(SK_ID_CURR) AS SK_ID_CURR,
       coalesce(stddev_samp(AMT_PAYMENT), 0) AS PAYMENT_VOLATILITY,
       coalesce(stddev_samp(AMT_INSTALMENT), 0) AS INSTALMENT_VOLATILITY,
       count(*) AS INSTALLMENT_COUNT,
       arg_min(DAYS_ENTRY_PAYMENT, (DAYS_INSTALMENT, NUM_INSTALMENT_NUMBER, DAYS_ENTRY_PAYMENT))
         FILTER (WHERE DAYS_ENTRY_PAYMENT IS NOT NULL) - min(DAYS_INSTALMENT) AS INSTALLMENT_FIRST_DUE_DIFF,
       arg_max(DAYS_ENTRY_PAYMENT, (DAYS_INSTALMENT, NUM_INSTALMENT_NUMBER, DAYS_ENTRY_PAYMENT))
         FILTER (WHERE DAYS_ENTRY_PAYMENT IS NOT NULL) - max(DAYS_INSTALMENT) AS INSTALLMENT_LAST_DUE_DIFF,
       avg(DAYS_ENTRY_PAYMENT) - avg(DAYS_INSTALMENT) AS DUE_DIFF_MEAN,
       max(DAYS_ENTRY_PAYMENT) - max(DAYS_INSTALMENT) AS DUE_DIFF_MAX,
       min(DAYS_ENTRY_PAYMENT) - min(DAYS_INSTALMENT) AS DUE_DIFF_MIN,
       var_samp(DAYS_ENTRY_PAYMENT) - var_samp(DAYS_INSTALMENT) AS DUE_DIFF_VAR
FROM installments_payments
GROUP BY SK_ID_PREV
