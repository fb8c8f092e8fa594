-- One-hot column names per string value (and the missing column), cleaned
-- of braces, brackets, colons, commas and quotes, with case-insensitive clashes.
WITH v AS (
  SELECT DISTINCT 'application_train' AS table_name, 'NAME_CONTRACT_TYPE' AS source_column, NAME_CONTRACT_TYPE AS value FROM application_train WHERE NAME_CONTRACT_TYPE IS NOT NULL
  UNION ALL SELECT 'application_train', 'NAME_CONTRACT_TYPE', NULL
  UNION ALL SELECT DISTINCT 'application_train' AS table_name, 'CODE_GENDER' AS source_column, CODE_GENDER AS value FROM application_train WHERE CODE_GENDER IS NOT NULL
  UNION ALL SELECT 'application_train', 'CODE_GENDER', NULL
  UNION ALL SELECT DISTINCT 'application_train' AS table_name, 'FLAG_OWN_CAR' AS source_column, FLAG_OWN_CAR AS value FROM application_train WHERE FLAG_OWN_CAR IS NOT NULL
  UNION ALL SELECT 'application_train', 'FLAG_OWN_CAR', NULL
  UNION ALL SELECT DISTINCT 'application_train' AS table_name, 'FLAG_OWN_REALTY' AS source_column, FLAG_OWN_REALTY AS value FROM application_train WHERE FLAG_OWN_REALTY IS NOT NULL
  UNION ALL SELECT 'application_train', 'FLAG_OWN_REALTY', NULL
  UNION ALL SELECT DISTINCT 'application_train' AS table_name, 'NAME_TYPE_SUITE' AS source_column, NAME_TYPE_SUITE AS value FROM application_train WHERE NAME_TYPE_SUITE IS NOT NULL
  UNION ALL SELECT 'application_train', 'NAME_TYPE_SUITE', NULL
  UNION ALL SELECT DISTINCT 'application_train' AS table_name, 'NAME_INCOME_TYPE' AS source_column, NAME_INCOME_TYPE AS value FROM application_train WHERE NAME_INCOME_TYPE IS NOT NULL
  UNION ALL SELECT 'application_train', 'NAME_INCOME_TYPE', NULL
  UNION ALL SELECT DISTINCT 'application_train' AS table_name, 'NAME_EDUCATION_TYPE' AS source_column, NAME_EDUCATION_TYPE AS value FROM application_train WHERE NAME_EDUCATION_TYPE IS NOT NULL
  UNION ALL SELECT 'application_train', 'NAME_EDUCATION_TYPE', NULL
  UNION ALL SELECT DISTINCT 'application_train' AS table_name, 'NAME_FAMILY_STATUS' AS source_column, NAME_FAMILY_STATUS AS value FROM application_train WHERE NAME_FAMILY_STATUS IS NOT NULL
  UNION ALL SELECT 'application_train', 'NAME_FAMILY_STATUS', NULL
  UNION ALL SELECT DISTINCT 'application_train' AS table_name, 'NAME_HOUSING_TYPE' AS source_column, NAME_HOUSING_TYPE AS value FROM application_train WHERE NAME_HOUSING_TYPE IS NOT NULL
  UNION ALL SELECT 'application_train', 'NAME_HOUSING_TYPE', NULL
  UNION ALL SELECT DISTINCT 'application_train' AS table_name, 'OCCUPATION_TYPE' AS source_column, OCCUPATION_TYPE AS value FROM application_train WHERE OCCUPATION_TYPE IS NOT NULL
  UNION ALL SELECT 'application_train', 'OCCUPATION_TYPE', NULL
  UNION ALL SELECT DISTINCT 'application_train' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS source_column, WEEKDAY_APPR_PROCESS_START AS value FROM application_train WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL
  UNION ALL SELECT 'application_train', 'WEEKDAY_APPR_PROCESS_START', NULL
  UNION ALL SELECT DISTINCT 'application_train' AS table_name, 'ORGANIZATION_TYPE' AS source_column, ORGANIZATION_TYPE AS value FROM application_train WHERE ORGANIZATION_TYPE IS NOT NULL
  UNION ALL SELECT 'application_train', 'ORGANIZATION_TYPE', NULL
  UNION ALL SELECT DISTINCT 'application_train' AS table_name, 'FONDKAPREMONT_MODE' AS source_column, FONDKAPREMONT_MODE AS value FROM application_train WHERE FONDKAPREMONT_MODE IS NOT NULL
  UNION ALL SELECT 'application_train', 'FONDKAPREMONT_MODE', NULL
  UNION ALL SELECT DISTINCT 'application_train' AS table_name, 'HOUSETYPE_MODE' AS source_column, HOUSETYPE_MODE AS value FROM application_train WHERE HOUSETYPE_MODE IS NOT NULL
  UNION ALL SELECT 'application_train', 'HOUSETYPE_MODE', NULL
  UNION ALL SELECT DISTINCT 'application_test' AS table_name, 'NAME_CONTRACT_TYPE' AS source_column, NAME_CONTRACT_TYPE AS value FROM application_test WHERE NAME_CONTRACT_TYPE IS NOT NULL
  UNION ALL SELECT 'application_test', 'NAME_CONTRACT_TYPE', NULL
  UNION ALL SELECT DISTINCT 'application_test' AS table_name, 'CODE_GENDER' AS source_column, CODE_GENDER AS value FROM application_test WHERE CODE_GENDER IS NOT NULL
  UNION ALL SELECT 'application_test', 'CODE_GENDER', NULL
  UNION ALL SELECT DISTINCT 'application_test' AS table_name, 'FLAG_OWN_CAR' AS source_column, FLAG_OWN_CAR AS value FROM application_test WHERE FLAG_OWN_CAR IS NOT NULL
  UNION ALL SELECT 'application_test', 'FLAG_OWN_CAR', NULL
  UNION ALL SELECT DISTINCT 'application_test' AS table_name, 'FLAG_OWN_REALTY' AS source_column, FLAG_OWN_REALTY AS value FROM application_test WHERE FLAG_OWN_REALTY IS NOT NULL
  UNION ALL SELECT 'application_test', 'FLAG_OWN_REALTY', NULL
  UNION ALL SELECT DISTINCT 'application_test' AS table_name, 'NAME_TYPE_SUITE' AS source_column, NAME_TYPE_SUITE AS value FROM application_test WHERE NAME_TYPE_SUITE IS NOT NULL
  UNION ALL SELECT 'application_test', 'NAME_TYPE_SUITE', NULL
  UNION ALL SELECT DISTINCT 'application_test' AS table_name, 'NAME_INCOME_TYPE' AS source_column, NAME_INCOME_TYPE AS value FROM application_test WHERE NAME_INCOME_TYPE IS NOT NULL
  UNION ALL SELECT 'application_test', 'NAME_INCOME_TYPE', NULL
  UNION ALL SELECT DISTINCT 'application_test' AS table_name, 'NAME_EDUCATION_TYPE' AS source_column, NAME_EDUCATION_TYPE AS value FROM application_test WHERE NAME_EDUCATION_TYPE IS NOT NULL
  UNION ALL SELECT 'application_test', 'NAME_EDUCATION_TYPE', NULL
  UNION ALL SELECT DISTINCT 'application_test' AS table_name, 'NAME_FAMILY_STATUS' AS source_column, NAME_FAMILY_STATUS AS value FROM application_test WHERE NAME_FAMILY_STATUS IS NOT NULL
  UNION ALL SELECT 'application_test', 'NAME_FAMILY_STATUS', NULL
  UNION ALL SELECT DISTINCT 'application_test' AS table_name, 'NAME_HOUSING_TYPE' AS source_column, NAME_HOUSING_TYPE AS value FROM application_test WHERE NAME_HOUSING_TYPE IS NOT NULL
  UNION ALL SELECT 'application_test', 'NAME_HOUSING_TYPE', NULL
  UNION ALL SELECT DISTINCT 'application_test' AS table_name, 'OCCUPATION_TYPE' AS source_column, OCCUPATION_TYPE AS value FROM application_test WHERE OCCUPATION_TYPE IS NOT NULL
  UNION ALL SELECT 'application_test', 'OCCUPATION_TYPE', NULL
  UNION ALL SELECT DISTINCT 'application_test' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS source_column, WEEKDAY_APPR_PROCESS_START AS value FROM application_test WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL
  UNION ALL SELECT 'application_test', 'WEEKDAY_APPR_PROCESS_START', NULL
  UNION ALL SELECT DISTINCT 'application_test' AS table_name, 'ORGANIZATION_TYPE' AS source_column, ORGANIZATION_TYPE AS value FROM application_test WHERE ORGANIZATION_TYPE IS NOT NULL
  UNION ALL SELECT 'application_test', 'ORGANIZATION_TYPE', NULL
  UNION ALL SELECT DISTINCT 'application_test' AS table_name, 'FONDKAPREMONT_MODE' AS source_column, FONDKAPREMONT_MODE AS value FROM application_test WHERE FONDKAPREMONT_MODE IS NOT NULL
  UNION ALL SELECT 'application_test', 'FONDKAPREMONT_MODE', NULL
  UNION ALL SELECT DISTINCT 'application_test' AS table_name, 'HOUSETYPE_MODE' AS source_column, HOUSETYPE_MODE AS value FROM application_test WHERE HOUSETYPE_MODE IS NOT NULL
  UNION ALL SELECT 'application_test', 'HOUSETYPE_MODE', NULL
  UNION ALL SELECT DISTINCT 'previous_application' AS table_name, 'NAME_CONTRACT_TYPE' AS source_column, NAME_CONTRACT_TYPE AS value FROM previous_application WHERE NAME_CONTRACT_TYPE IS NOT NULL
  UNION ALL SELECT 'previous_application', 'NAME_CONTRACT_TYPE', NULL
  UNION ALL SELECT DISTINCT 'previous_application' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS source_column, WEEKDAY_APPR_PROCESS_START AS value FROM previous_application WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL
  UNION ALL SELECT 'previous_application', 'WEEKDAY_APPR_PROCESS_START', NULL
  UNION ALL SELECT DISTINCT 'previous_application' AS table_name, 'FLAG_LAST_APPL_PER_CONTRACT' AS source_column, FLAG_LAST_APPL_PER_CONTRACT AS value FROM previous_application WHERE FLAG_LAST_APPL_PER_CONTRACT IS NOT NULL
  UNION ALL SELECT 'previous_application', 'FLAG_LAST_APPL_PER_CONTRACT', NULL
  UNION ALL SELECT DISTINCT 'previous_application' AS table_name, 'NAME_CASH_LOAN_PURPOSE' AS source_column, NAME_CASH_LOAN_PURPOSE AS value FROM previous_application WHERE NAME_CASH_LOAN_PURPOSE IS NOT NULL
  UNION ALL SELECT 'previous_application', 'NAME_CASH_LOAN_PURPOSE', NULL
  UNION ALL SELECT DISTINCT 'previous_application' AS table_name, 'NAME_CONTRACT_STATUS' AS source_column, NAME_CONTRACT_STATUS AS value FROM previous_application WHERE NAME_CONTRACT_STATUS IS NOT NULL
  UNION ALL SELECT 'previous_application', 'NAME_CONTRACT_STATUS', NULL
  UNION ALL SELECT DISTINCT 'previous_application' AS table_name, 'NAME_PAYMENT_TYPE' AS source_column, NAME_PAYMENT_TYPE AS value FROM previous_application WHERE NAME_PAYMENT_TYPE IS NOT NULL
  UNION ALL SELECT 'previous_application', 'NAME_PAYMENT_TYPE', NULL
  UNION ALL SELECT DISTINCT 'previous_application' AS table_name, 'CODE_REJECT_REASON' AS source_column, CODE_REJECT_REASON AS value FROM previous_application WHERE CODE_REJECT_REASON IS NOT NULL
  UNION ALL SELECT 'previous_application', 'CODE_REJECT_REASON', NULL
  UNION ALL SELECT DISTINCT 'previous_application' AS table_name, 'NAME_CLIENT_TYPE' AS source_column, NAME_CLIENT_TYPE AS value FROM previous_application WHERE NAME_CLIENT_TYPE IS NOT NULL
  UNION ALL SELECT 'previous_application', 'NAME_CLIENT_TYPE', NULL
  UNION ALL SELECT DISTINCT 'previous_application' AS table_name, 'NAME_GOODS_CATEGORY' AS source_column, NAME_GOODS_CATEGORY AS value FROM previous_application WHERE NAME_GOODS_CATEGORY IS NOT NULL
  UNION ALL SELECT 'previous_application', 'NAME_GOODS_CATEGORY', NULL
  UNION ALL SELECT DISTINCT 'previous_application' AS table_name, 'NAME_PORTFOLIO' AS source_column, NAME_PORTFOLIO AS value FROM previous_application WHERE NAME_PORTFOLIO IS NOT NULL
  UNION ALL SELECT 'previous_application', 'NAME_PORTFOLIO', NULL
  UNION ALL SELECT DISTINCT 'previous_application' AS table_name, 'CHANNEL_TYPE' AS source_column, CHANNEL_TYPE AS value FROM previous_application WHERE CHANNEL_TYPE IS NOT NULL
  UNION ALL SELECT 'previous_application', 'CHANNEL_TYPE', NULL
  UNION ALL SELECT DISTINCT 'previous_application' AS table_name, 'NAME_SELLER_INDUSTRY' AS source_column, NAME_SELLER_INDUSTRY AS value FROM previous_application WHERE NAME_SELLER_INDUSTRY IS NOT NULL
  UNION ALL SELECT 'previous_application', 'NAME_SELLER_INDUSTRY', NULL
  UNION ALL SELECT DISTINCT 'previous_application' AS table_name, 'NAME_YIELD_GROUP' AS source_column, NAME_YIELD_GROUP AS value FROM previous_application WHERE NAME_YIELD_GROUP IS NOT NULL
  UNION ALL SELECT 'previous_application', 'NAME_YIELD_GROUP', NULL
  UNION ALL SELECT DISTINCT 'previous_application' AS table_name, 'PRODUCT_COMBINATION' AS source_column, PRODUCT_COMBINATION AS value FROM previous_application WHERE PRODUCT_COMBINATION IS NOT NULL
  UNION ALL SELECT 'previous_application', 'PRODUCT_COMBINATION', NULL
  UNION ALL SELECT DISTINCT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS source_column, CREDIT_ACTIVE AS value FROM bureau WHERE CREDIT_ACTIVE IS NOT NULL
  UNION ALL SELECT 'bureau', 'CREDIT_ACTIVE', NULL
  UNION ALL SELECT DISTINCT 'bureau' AS table_name, 'CREDIT_CURRENCY' AS source_column, CREDIT_CURRENCY AS value FROM bureau WHERE CREDIT_CURRENCY IS NOT NULL
  UNION ALL SELECT 'bureau', 'CREDIT_CURRENCY', NULL
  UNION ALL SELECT DISTINCT 'bureau' AS table_name, 'CREDIT_TYPE' AS source_column, CREDIT_TYPE AS value FROM bureau WHERE CREDIT_TYPE IS NOT NULL
  UNION ALL SELECT 'bureau', 'CREDIT_TYPE', NULL
), n AS (
  SELECT *, CASE WHEN value IS NULL THEN source_column || '_nan' ELSE source_column || '_' || value END AS raw_name
  FROM v
), c AS (SELECT *, regexp_replace(raw_name, '[{}\[\]:,"'']', '', 'g') AS clean_name FROM n)
SELECT table_name, source_column, value, raw_name, clean_name,
       CASE WHEN count(*) OVER (PARTITION BY table_name, lower(clean_name)) > 1 THEN 1 ELSE 0 END AS clash
FROM c
