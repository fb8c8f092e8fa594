-- Derived applicant features on cleaned rows (days >= 0 and sentinels nulled).
WITH s AS (
  SELECT SK_ID_CURR, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, CNT_FAM_MEMBERS,
         EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3,
         CASE WHEN DAYS_BIRTH < 0 THEN DAYS_BIRTH END AS DAYS_BIRTH,
         CASE WHEN DAYS_EMPLOYED < 0 THEN DAYS_EMPLOYED END AS DAYS_EMPLOYED,
         CASE WHEN ORGANIZATION_TYPE IN ('XNA', 'Unknown', 'not specified') THEN NULL ELSE ORGANIZATION_TYPE END AS ORG,
         CASE WHEN NAME_EDUCATION_TYPE IN ('XNA', 'Unknown', 'not specified') THEN NULL ELSE NAME_EDUCATION_TYPE END AS EDU
  FROM (SELECT * EXCLUDE (TARGET) FROM application_train UNION ALL SELECT * FROM application_test)
), med AS (
  SELECT ORG, EDU, quantile_cont(AMT_INCOME_TOTAL, 0.5) AS m
  FROM s WHERE ORG IS NOT NULL AND EDU IS NOT NULL GROUP BY 1, 2
), e AS (
  SELECT s.*, m,
    (CASE WHEN EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END
     + CASE WHEN EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END) AS n,
    coalesce(EXT_SOURCE_1, 0) + coalesce(EXT_SOURCE_2, 0) + coalesce(EXT_SOURCE_3, 0) AS tot
  FROM s LEFT JOIN med ON s.ORG = med.ORG AND s.EDU = med.EDU
)
SELECT SK_ID_CURR,
  DAYS_EMPLOYED / NULLIF(DAYS_BIRTH, 0) AS DAYS_EMPLOYED_PERC,
  AMT_INCOME_TOTAL / NULLIF(AMT_CREDIT, 0) AS INCOME_CREDIT_PERC,
  AMT_INCOME_TOTAL / NULLIF(CNT_FAM_MEMBERS, 0) AS INCOME_PER_PERSON,
  AMT_ANNUITY / NULLIF(AMT_INCOME_TOTAL, 0) AS ANNUITY_INCOME_PERC,
  AMT_ANNUITY / NULLIF(AMT_CREDIT, 0) AS PAYMENT_RATE,
  AMT_CREDIT / NULLIF(AMT_ANNUITY, 0) AS CREDIT_TO_ANNUITY_RATIO,
  AMT_CREDIT / NULLIF(AMT_GOODS_PRICE, 0) AS CREDIT_TO_GOODS_RATIO,
  AMT_INCOME_TOTAL / NULLIF(DAYS_EMPLOYED, 0) AS INCOME_TO_EMPLOYED_RATIO,
  AMT_INCOME_TOTAL / NULLIF(m, 0) AS INCOME_RATIO,
  -CAST(trunc(DAYS_BIRTH / 365.0) AS BIGINT) AS AGE,
  EXT_SOURCE_1 * EXT_SOURCE_2 * EXT_SOURCE_3 AS EXT_SOURCE_PROD,
  2 * EXT_SOURCE_1 + 3 * EXT_SOURCE_2 + EXT_SOURCE_3 AS EXT_SOURCE_WEIGHTED,
  CASE WHEN n > 0 THEN tot / n END AS EXT_SOURCE_MEAN,
  CASE WHEN n >= 2 THEN sqrt((coalesce((EXT_SOURCE_1 - tot / n) ^ 2, 0) + coalesce((EXT_SOURCE_2 - tot / n) ^ 2, 0)
                             + coalesce((EXT_SOURCE_3 - tot / n) ^ 2, 0)) / (n - 1)) END AS EXT_SOURCE_STD,
  least(EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3) AS EXT_SOURCE_MIN,
  greatest(EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3) AS EXT_SOURCE_MAX
FROM e
