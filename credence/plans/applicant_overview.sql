-- Key figures from every history table per applicant.
WITH apps AS (
  SELECT SK_ID_CURR, TARGET FROM application_train
  UNION ALL SELECT SK_ID_CURR, NULL FROM application_test
), b AS (
  SELECT SK_ID_CURR, sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_DEBT END) AS d
  FROM bureau GROUP BY 1
), pr AS (
  SELECT SK_ID_CURR, count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS n
  FROM previous_application GROUP BY 1
), cc AS (
  SELECT SK_ID_CURR, max(CASE WHEN AMT_CREDIT_LIMIT_ACTUAL > 0 THEN AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL END) AS u
  FROM credit_card_balance GROUP BY 1
), ins AS (
  SELECT SK_ID_CURR,
    avg(CASE WHEN DAYS_ENTRY_PAYMENT IS NOT NULL AND DAYS_INSTALMENT IS NOT NULL
             THEN CASE WHEN DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT THEN 1.0 ELSE 0.0 END END) AS s
  FROM installments_payments GROUP BY 1
), po AS (SELECT SK_ID_CURR, max(SK_DPD) AS m FROM pos_cash_balance GROUP BY 1)
SELECT a.SK_ID_CURR, a.TARGET, coalesce(b.d, 0) AS bureau_active_debt, coalesce(pr.n, 0) AS prev_approved,
  cc.u AS card_max_utilization, ins.s AS late_payment_share, po.m AS pos_max_dpd
FROM apps a LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN pr USING (SK_ID_CURR)
  LEFT JOIN cc USING (SK_ID_CURR) LEFT JOIN ins USING (SK_ID_CURR) LEFT JOIN po USING (SK_ID_CURR)
