-- Count and share of each string value of the POS table and of the label.
SELECT 'pos_cash_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name,
       NAME_CONTRACT_STATUS AS value, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM pos_cash_balance WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY NAME_CONTRACT_STATUS
UNION ALL
SELECT 'application_train', 'TARGET', CAST(TARGET AS VARCHAR), count(*), count(*) / sum(count(*)) OVER ()
FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET
