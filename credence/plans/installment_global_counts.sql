-- Two table-wide counts on every payment row.
SELECT SK_ID_PREV, SK_ID_CURR,
       (SELECT count(*) FROM installments_payments WHERE DAYS_ENTRY_PAYMENT > 0) AS DELAYED_PAYMENT_COUNT,
       (SELECT count(*) FROM installments_payments WHERE NUM_INSTALMENT_VERSION > 1) AS VERSION_PAYMENT_INTERACTION
FROM installments_payments
