-- (Missing values ride through the unpivot as NaN.)
-- Training-mean fill and population-deviation scaling for all applicants.
WITH tl AS (
  UNPIVOT (SELECT CAST(CNT_CHILDREN AS DOUBLE) AS CNT_CHILDREN, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS AMT_INCOME_TOTAL, CAST(AMT_CREDIT AS DOUBLE) AS AMT_CREDIT, CAST(AMT_ANNUITY AS DOUBLE) AS AMT_ANNUITY, CAST(AMT_GOODS_PRICE AS DOUBLE) AS AMT_GOODS_PRICE, CAST(REGION_POPULATION_RELATIVE AS DOUBLE) AS REGION_POPULATION_RELATIVE, CAST(DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH, CAST(DAYS_EMPLOYED AS DOUBLE) AS DAYS_EMPLOYED, CAST(DAYS_REGISTRATION AS DOUBLE) AS DAYS_REGISTRATION, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS DAYS_ID_PUBLISH, CAST(OWN_CAR_AGE AS DOUBLE) AS OWN_CAR_AGE, CAST(FLAG_MOBIL AS DOUBLE) AS FLAG_MOBIL, CAST(FLAG_EMAIL AS DOUBLE) AS FLAG_EMAIL, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS CNT_FAM_MEMBERS, CAST(REGION_RATING_CLIENT AS DOUBLE) AS REGION_RATING_CLIENT, CAST(HOUR_APPR_PROCESS_START AS DOUBLE) AS HOUR_APPR_PROCESS_START, CAST(EXT_SOURCE_1 AS DOUBLE) AS EXT_SOURCE_1, CAST(EXT_SOURCE_2 AS DOUBLE) AS EXT_SOURCE_2, CAST(EXT_SOURCE_3 AS DOUBLE) AS EXT_SOURCE_3, CAST(APARTMENTS_AVG AS DOUBLE) AS APARTMENTS_AVG, CAST(TOTALAREA_MODE AS DOUBLE) AS TOTALAREA_MODE, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS DAYS_LAST_PHONE_CHANGE, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_YEAR, CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS FLAG_DOCUMENT_3 FROM application_train) ON COLUMNS(*) INTO NAME feature VALUE x
), n AS (SELECT count(*) AS n FROM application_train),
s AS (
  SELECT feature, avg(x) AS m, sqrt(var_pop(x) * count(x) / any_value(n.n)) AS sd
  FROM tl, n WHERE x IS NOT NULL GROUP BY feature
), al AS (
  UNPIVOT (SELECT SK_ID_CURR, coalesce(CAST(CNT_CHILDREN AS DOUBLE), 'NaN'::DOUBLE) AS CNT_CHILDREN, coalesce(CAST(AMT_INCOME_TOTAL AS DOUBLE), 'NaN'::DOUBLE) AS AMT_INCOME_TOTAL, coalesce(CAST(AMT_CREDIT AS DOUBLE), 'NaN'::DOUBLE) AS AMT_CREDIT, coalesce(CAST(AMT_ANNUITY AS DOUBLE), 'NaN'::DOUBLE) AS AMT_ANNUITY, coalesce(CAST(AMT_GOODS_PRICE AS DOUBLE), 'NaN'::DOUBLE) AS AMT_GOODS_PRICE, coalesce(CAST(REGION_POPULATION_RELATIVE AS DOUBLE), 'NaN'::DOUBLE) AS REGION_POPULATION_RELATIVE, coalesce(CAST(DAYS_BIRTH AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_BIRTH, coalesce(CAST(DAYS_EMPLOYED AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_EMPLOYED, coalesce(CAST(DAYS_REGISTRATION AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_REGISTRATION, coalesce(CAST(DAYS_ID_PUBLISH AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_ID_PUBLISH, coalesce(CAST(OWN_CAR_AGE AS DOUBLE), 'NaN'::DOUBLE) AS OWN_CAR_AGE, coalesce(CAST(FLAG_MOBIL AS DOUBLE), 'NaN'::DOUBLE) AS FLAG_MOBIL, coalesce(CAST(FLAG_EMAIL AS DOUBLE), 'NaN'::DOUBLE) AS FLAG_EMAIL, coalesce(CAST(CNT_FAM_MEMBERS AS DOUBLE), 'NaN'::DOUBLE) AS CNT_FAM_MEMBERS, coalesce(CAST(REGION_RATING_CLIENT AS DOUBLE), 'NaN'::DOUBLE) AS REGION_RATING_CLIENT, coalesce(CAST(HOUR_APPR_PROCESS_START AS DOUBLE), 'NaN'::DOUBLE) AS HOUR_APPR_PROCESS_START, coalesce(CAST(EXT_SOURCE_1 AS DOUBLE), 'NaN'::DOUBLE) AS EXT_SOURCE_1, coalesce(CAST(EXT_SOURCE_2 AS DOUBLE), 'NaN'::DOUBLE) AS EXT_SOURCE_2, coalesce(CAST(EXT_SOURCE_3 AS DOUBLE), 'NaN'::DOUBLE) AS EXT_SOURCE_3, coalesce(CAST(APARTMENTS_AVG AS DOUBLE), 'NaN'::DOUBLE) AS APARTMENTS_AVG, coalesce(CAST(TOTALAREA_MODE AS DOUBLE), 'NaN'::DOUBLE) AS TOTALAREA_MODE, coalesce(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_LAST_PHONE_CHANGE, coalesce(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE), 'NaN'::DOUBLE) AS AMT_REQ_CREDIT_BUREAU_YEAR, coalesce(CAST(FLAG_DOCUMENT_3 AS DOUBLE), 'NaN'::DOUBLE) AS FLAG_DOCUMENT_3 FROM application_train
           UNION ALL SELECT SK_ID_CURR, coalesce(CAST(CNT_CHILDREN AS DOUBLE), 'NaN'::DOUBLE) AS CNT_CHILDREN, coalesce(CAST(AMT_INCOME_TOTAL AS DOUBLE), 'NaN'::DOUBLE) AS AMT_INCOME_TOTAL, coalesce(CAST(AMT_CREDIT AS DOUBLE), 'NaN'::DOUBLE) AS AMT_CREDIT, coalesce(CAST(AMT_ANNUITY AS DOUBLE), 'NaN'::DOUBLE) AS AMT_ANNUITY, coalesce(CAST(AMT_GOODS_PRICE AS DOUBLE), 'NaN'::DOUBLE) AS AMT_GOODS_PRICE, coalesce(CAST(REGION_POPULATION_RELATIVE AS DOUBLE), 'NaN'::DOUBLE) AS REGION_POPULATION_RELATIVE, coalesce(CAST(DAYS_BIRTH AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_BIRTH, coalesce(CAST(DAYS_EMPLOYED AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_EMPLOYED, coalesce(CAST(DAYS_REGISTRATION AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_REGISTRATION, coalesce(CAST(DAYS_ID_PUBLISH AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_ID_PUBLISH, coalesce(CAST(OWN_CAR_AGE AS DOUBLE), 'NaN'::DOUBLE) AS OWN_CAR_AGE, coalesce(CAST(FLAG_MOBIL AS DOUBLE), 'NaN'::DOUBLE) AS FLAG_MOBIL, coalesce(CAST(FLAG_EMAIL AS DOUBLE), 'NaN'::DOUBLE) AS FLAG_EMAIL, coalesce(CAST(CNT_FAM_MEMBERS AS DOUBLE), 'NaN'::DOUBLE) AS CNT_FAM_MEMBERS, coalesce(CAST(REGION_RATING_CLIENT AS DOUBLE), 'NaN'::DOUBLE) AS REGION_RATING_CLIENT, coalesce(CAST(HOUR_APPR_PROCESS_START AS DOUBLE), 'NaN'::DOUBLE) AS HOUR_APPR_PROCESS_START, coalesce(CAST(EXT_SOURCE_1 AS DOUBLE), 'NaN'::DOUBLE) AS EXT_SOURCE_1, coalesce(CAST(EXT_SOURCE_2 AS DOUBLE), 'NaN'::DOUBLE) AS EXT_SOURCE_2, coalesce(CAST(EXT_SOURCE_3 AS DOUBLE), 'NaN'::DOUBLE) AS EXT_SOURCE_3, coalesce(CAST(APARTMENTS_AVG AS DOUBLE), 'NaN'::DOUBLE) AS APARTMENTS_AVG, coalesce(CAST(TOTALAREA_MODE AS DOUBLE), 'NaN'::DOUBLE) AS TOTALAREA_MODE, coalesce(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_LAST_PHONE_CHANGE, coalesce(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE), 'NaN'::DOUBLE) AS AMT_REQ_CREDIT_BUREAU_YEAR, coalesce(CAST(FLAG_DOCUMENT_3 AS DOUBLE), 'NaN'::DOUBLE) AS FLAG_DOCUMENT_3 FROM application_test)
  ON COLUMNS(* EXCLUDE (SK_ID_CURR)) INTO NAME feature VALUE x
)
SELECT al.SK_ID_CURR, al.feature, coalesce(al.x, s.m) AS filled,
       (coalesce(al.x, s.m) - s.m) / CASE WHEN s.sd > 0 THEN s.sd ELSE 1 END AS z
FROM (SELECT SK_ID_CURR, feature, CASE WHEN isnan(x) THEN NULL ELSE x END AS x FROM al) al JOIN s ON al.feature = s.feature
