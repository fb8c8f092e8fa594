-- Per outside credit, with applicant history statistics in
-- (DAYS_CREDIT, SK_ID_BUREAU) order and one table-wide share.
WITH share AS (
  SELECT avg(CASE WHEN AMT_CREDIT_SUM_DEBT > 0.5 * AMT_CREDIT_SUM THEN 1.0 ELSE 0.0 END) AS s
  FROM bureau
), w AS (
  SELECT *,
         avg(DAYS_CREDIT) OVER (PARTITION BY SK_ID_CURR) AS DAYS_CREDIT_mean,
         last_value(DAYS_CREDIT) OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT, SK_ID_BUREAU
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_DAYS_CREDIT,
         CASE WHEN count(DAYS_CREDIT) OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT, SK_ID_BUREAU
                   ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12
              THEN avg(DAYS_CREDIT) OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT, SK_ID_BUREAU
                   ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS BUREAU_AVG_LOAN_12M
  FROM bureau
)
SELECT SK_ID_BUREAU, SK_ID_CURR,
       DAYS_CREDIT - DAYS_CREDIT_ENDDATE AS CREDIT_DURATION,
       DAYS_CREDIT_ENDDATE - DAYS_ENDDATE_FACT AS ENDDATE_DIF,
       AMT_CREDIT_SUM / NULLIF(AMT_CREDIT_SUM_DEBT, 0) AS DEBT_PERCENTAGE,
       AMT_CREDIT_SUM - AMT_CREDIT_SUM_DEBT AS DEBT_CREDIT_DIFF,
       AMT_CREDIT_SUM / NULLIF(AMT_ANNUITY, 0) AS CREDIT_TO_ANNUITY_RATIO,
       DAYS_CREDIT - DAYS_ENDDATE_FACT AS BUREAU_CREDIT_FACT_DIFF,
       DAYS_CREDIT - DAYS_CREDIT_ENDDATE AS BUREAU_CREDIT_ENDDATE_DIFF,
       AMT_CREDIT_SUM_DEBT / NULLIF(AMT_CREDIT_SUM, 0) AS BUREAU_CREDIT_DEBT_RATIO,
       AMT_CREDIT_SUM_DEBT / NULLIF(AMT_CREDIT_SUM_LIMIT, 0) AS UTILIZATION_RATIO,
       CASE WHEN CREDIT_DAY_OVERDUE > 0 THEN 1 ELSE 0 END AS BUREAU_IS_DPD,
       CASE WHEN CREDIT_DAY_OVERDUE > 60 THEN 1 ELSE 0 END AS BUREAU_IS_DPD_OVER60,
       CASE WHEN CREDIT_DAY_OVERDUE > 120 THEN 1 ELSE 0 END AS BUREAU_IS_DPD_OVER120,
       DAYS_CREDIT_mean, last_DAYS_CREDIT, BUREAU_AVG_LOAN_12M, share.s AS BUREAU_PCT_HIGH_DEBT_RATIO
FROM w, share
