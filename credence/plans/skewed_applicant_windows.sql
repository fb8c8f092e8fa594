SELECT CREDIT_ID, SK_ID_CURR, DAYS_CREDIT,
       CASE WHEN count(*) OVER last_twelve = 12 THEN avg(DAYS_CREDIT) OVER last_twelve END AS BUREAU_AVG_LOAN_12M
FROM credit_register
WINDOW last_twelve AS (PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT, CREDIT_ID ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
