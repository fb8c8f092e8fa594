-- Rows, distinct rows and extra copies per table.
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS duplicate_rows FROM (
SELECT 'application_train' AS table_name, (SELECT count(*) FROM application_train) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM application_train)) AS distinct_rows
UNION ALL SELECT 'application_test', (SELECT count(*) FROM application_test), (SELECT count(*) FROM (SELECT DISTINCT * FROM application_test))
UNION ALL SELECT 'bureau', (SELECT count(*) FROM bureau), (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau))
UNION ALL SELECT 'bureau_balance', (SELECT count(*) FROM bureau_balance), (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance))
UNION ALL SELECT 'previous_application', (SELECT count(*) FROM previous_application), (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application))
UNION ALL SELECT 'pos_cash_balance', (SELECT count(*) FROM pos_cash_balance), (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance))
UNION ALL SELECT 'installments_payments', (SELECT count(*) FROM installments_payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments))
UNION ALL SELECT 'credit_card_balance', (SELECT count(*) FROM credit_card_balance), (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance))
)
