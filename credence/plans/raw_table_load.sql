-- Rows read, rejected for a null key, and kept, per raw table.
SELECT 'application_train' AS "table", count(*) AS rows_read, count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS rows_rejected, count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL) AS rows_kept FROM application_train
UNION ALL SELECT 'application_test', count(*), count(*) FILTER (WHERE SK_ID_CURR IS NULL), count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL) FROM application_test
UNION ALL SELECT 'bureau', count(*), count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_BUREAU IS NULL), count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_BUREAU IS NOT NULL) FROM bureau
UNION ALL SELECT 'bureau_balance', count(*), count(*) FILTER (WHERE SK_ID_BUREAU IS NULL), count(*) FILTER (WHERE SK_ID_BUREAU IS NOT NULL) FROM bureau_balance
UNION ALL SELECT 'previous_application', count(*), count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_PREV IS NULL), count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_PREV IS NOT NULL) FROM previous_application
UNION ALL SELECT 'pos_cash_balance', count(*), count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_PREV IS NULL), count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_PREV IS NOT NULL) FROM pos_cash_balance
UNION ALL SELECT 'installments_payments', count(*), count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_PREV IS NULL), count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_PREV IS NOT NULL) FROM installments_payments
UNION ALL SELECT 'credit_card_balance', count(*), count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_PREV IS NULL), count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_PREV IS NOT NULL) FROM credit_card_balance
