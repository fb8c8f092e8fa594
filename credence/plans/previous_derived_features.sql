-- Per earlier application, after nulling whole 'XNA' strings.
WITH p AS (
  SELECT SK_ID_PREV, SK_ID_CURR, AMT_APPLICATION, AMT_CREDIT, AMT_DOWN_PAYMENT, AMT_GOODS_PRICE,
         AMT_ANNUITY, CNT_PAYMENT, DAYS_DECISION,
         NULLIF(NAME_CONTRACT_TYPE, 'XNA') AS NAME_CONTRACT_TYPE,
         NULLIF(NAME_CLIENT_TYPE, 'XNA') AS NAME_CLIENT_TYPE
  FROM previous_application
)
SELECT SK_ID_PREV, SK_ID_CURR,
       AMT_APPLICATION / NULLIF(AMT_CREDIT, 0) AS APP_CREDIT_PERC,
       AMT_DOWN_PAYMENT / NULLIF(AMT_CREDIT, 0) AS RATIO_DOWN_PAYMENT_TO_CREDIT,
       AMT_CREDIT / NULLIF(AMT_GOODS_PRICE, 0) AS RATIO_CREDIT_TO_GOODS,
       AMT_ANNUITY / NULLIF(AMT_CREDIT, 0) AS RATIO_ANNUITY_TO_CREDIT,
       AMT_CREDIT / NULLIF(AMT_ANNUITY, 0) AS RATIO_CREDIT_TO_ANNUITY,
       100 * (AMT_CREDIT - AMT_APPLICATION) / NULLIF(AMT_APPLICATION, 0) AS AMT_DIFF_PERCENT,
       AMT_ANNUITY * CNT_PAYMENT AS ANNUITY_PAYMENT_PRODUCT,
       CAST(floor(DAYS_DECISION / 365.0) AS BIGINT) AS DAYS_DECISION_YEAR,
       NAME_CONTRACT_TYPE || '_' || NAME_CLIENT_TYPE AS CONTRACT_CLIENT_TYPE,
       CASE WHEN AMT_DOWN_PAYMENT > 10000 THEN 1 ELSE 0 END AS HIGH_DOWN_PAYMENT,
       CASE WHEN AMT_GOODS_PRICE IS NULL THEN 1 ELSE 0 END AS MISSING_AMT_GOODS_PRICE
FROM p
