-- Stacked applicants: day offsets >= 0 and whole-value sentinels nulled.
WITH stacked AS (
  SELECT SK_ID_CURR, 1 AS is_train, TARGET, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_ID_PUBLISH,
         DAYS_REGISTRATION, DAYS_LAST_PHONE_CHANGE, CODE_GENDER, ORGANIZATION_TYPE,
         NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, FONDKAPREMONT_MODE
  FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, 0, NULL, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_ID_PUBLISH,
         DAYS_REGISTRATION, DAYS_LAST_PHONE_CHANGE, CODE_GENDER, ORGANIZATION_TYPE,
         NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, FONDKAPREMONT_MODE
  FROM application_test
)
SELECT SK_ID_CURR, is_train, TARGET,
       CASE WHEN DAYS_BIRTH < 0 THEN DAYS_BIRTH END AS DAYS_BIRTH,
       CASE WHEN DAYS_EMPLOYED < 0 THEN DAYS_EMPLOYED END AS DAYS_EMPLOYED,
       CASE WHEN DAYS_ID_PUBLISH < 0 THEN DAYS_ID_PUBLISH END AS DAYS_ID_PUBLISH,
       CASE WHEN DAYS_REGISTRATION < 0 THEN DAYS_REGISTRATION END AS DAYS_REGISTRATION,
       CASE WHEN DAYS_LAST_PHONE_CHANGE < 0 THEN DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE,
       CASE WHEN CODE_GENDER IN ('XNA', 'Unknown', 'not specified') THEN NULL ELSE CODE_GENDER END AS CODE_GENDER,
       CASE WHEN ORGANIZATION_TYPE IN ('XNA', 'Unknown', 'not specified') THEN NULL ELSE ORGANIZATION_TYPE END AS ORGANIZATION_TYPE,
       CASE WHEN NAME_EDUCATION_TYPE IN ('XNA', 'Unknown', 'not specified') THEN NULL ELSE NAME_EDUCATION_TYPE END AS NAME_EDUCATION_TYPE,
       CASE WHEN NAME_FAMILY_STATUS IN ('XNA', 'Unknown', 'not specified') THEN NULL ELSE NAME_FAMILY_STATUS END AS NAME_FAMILY_STATUS,
       CASE WHEN FONDKAPREMONT_MODE IN ('XNA', 'Unknown', 'not specified') THEN NULL ELSE FONDKAPREMONT_MODE END AS FONDKAPREMONT_MODE
FROM stacked
