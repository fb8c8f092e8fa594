-- Rows and loans per applicant in each history table.
WITH apps AS (
  SELECT SK_ID_CURR, 1 AS is_train FROM application_train
  UNION ALL SELECT SK_ID_CURR, 0 FROM application_test
), b AS (SELECT SK_ID_CURR, count(*) AS n FROM bureau GROUP BY 1),
bm AS (
  SELECT o.SK_ID_CURR, count(*) AS n
  FROM bureau_balance bb JOIN (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM bureau) o
    ON bb.SK_ID_BUREAU = o.SK_ID_BUREAU GROUP BY 1
), pr AS (SELECT SK_ID_CURR, count(*) AS n FROM previous_application GROUP BY 1),
po AS (SELECT SK_ID_CURR, count(*) AS n, count(DISTINCT SK_ID_PREV) AS l FROM pos_cash_balance GROUP BY 1),
ins AS (SELECT SK_ID_CURR, count(*) AS n, count(DISTINCT SK_ID_PREV) AS l FROM installments_payments GROUP BY 1),
cc AS (SELECT SK_ID_CURR, count(*) AS n, count(DISTINCT SK_ID_PREV) AS l FROM credit_card_balance GROUP BY 1)
SELECT a.SK_ID_CURR, a.is_train,
  coalesce(b.n, 0) AS bureau_rows, coalesce(bm.n, 0) AS bureau_month_rows,
  coalesce(pr.n, 0) AS previous_rows, coalesce(po.n, 0) AS pos_rows,
  coalesce(ins.n, 0) AS installment_rows, coalesce(cc.n, 0) AS card_rows,
  coalesce(po.l, 0) AS pos_loans, coalesce(ins.l, 0) AS installment_loans, coalesce(cc.l, 0) AS card_loans
FROM apps a LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN bm USING (SK_ID_CURR)
  LEFT JOIN pr USING (SK_ID_CURR) LEFT JOIN po USING (SK_ID_CURR)
  LEFT JOIN ins USING (SK_ID_CURR) LEFT JOIN cc USING (SK_ID_CURR)
