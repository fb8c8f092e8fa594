-- Smoothed event-rate score (s = 0.5, eps = 1e-10) per quantile bin of the
-- max+1-filled numeric columns and per category ('Missing' always present).
-- (Missing numbers ride through the unpivot as NaN before filling.)
WITH lab AS (SELECT * FROM application_train WHERE TARGET IS NOT NULL),
p AS (SELECT avg(TARGET) AS p FROM lab),
raw AS (
  UNPIVOT (SELECT TARGET, coalesce(CAST(CNT_CHILDREN AS DOUBLE), 'NaN'::DOUBLE) AS CNT_CHILDREN, coalesce(CAST(AMT_INCOME_TOTAL AS DOUBLE), 'NaN'::DOUBLE) AS AMT_INCOME_TOTAL, coalesce(CAST(AMT_CREDIT AS DOUBLE), 'NaN'::DOUBLE) AS AMT_CREDIT, coalesce(CAST(AMT_ANNUITY AS DOUBLE), 'NaN'::DOUBLE) AS AMT_ANNUITY, coalesce(CAST(AMT_GOODS_PRICE AS DOUBLE), 'NaN'::DOUBLE) AS AMT_GOODS_PRICE, coalesce(CAST(REGION_POPULATION_RELATIVE AS DOUBLE), 'NaN'::DOUBLE) AS REGION_POPULATION_RELATIVE, coalesce(CAST(DAYS_BIRTH AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_BIRTH, coalesce(CAST(DAYS_EMPLOYED AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_EMPLOYED, coalesce(CAST(DAYS_REGISTRATION AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_REGISTRATION, coalesce(CAST(DAYS_ID_PUBLISH AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_ID_PUBLISH, coalesce(CAST(OWN_CAR_AGE AS DOUBLE), 'NaN'::DOUBLE) AS OWN_CAR_AGE, coalesce(CAST(FLAG_MOBIL AS DOUBLE), 'NaN'::DOUBLE) AS FLAG_MOBIL, coalesce(CAST(FLAG_EMAIL AS DOUBLE), 'NaN'::DOUBLE) AS FLAG_EMAIL, coalesce(CAST(CNT_FAM_MEMBERS AS DOUBLE), 'NaN'::DOUBLE) AS CNT_FAM_MEMBERS, coalesce(CAST(REGION_RATING_CLIENT AS DOUBLE), 'NaN'::DOUBLE) AS REGION_RATING_CLIENT, coalesce(CAST(HOUR_APPR_PROCESS_START AS DOUBLE), 'NaN'::DOUBLE) AS HOUR_APPR_PROCESS_START, coalesce(CAST(EXT_SOURCE_1 AS DOUBLE), 'NaN'::DOUBLE) AS EXT_SOURCE_1, coalesce(CAST(EXT_SOURCE_2 AS DOUBLE), 'NaN'::DOUBLE) AS EXT_SOURCE_2, coalesce(CAST(EXT_SOURCE_3 AS DOUBLE), 'NaN'::DOUBLE) AS EXT_SOURCE_3, coalesce(CAST(APARTMENTS_AVG AS DOUBLE), 'NaN'::DOUBLE) AS APARTMENTS_AVG, coalesce(CAST(TOTALAREA_MODE AS DOUBLE), 'NaN'::DOUBLE) AS TOTALAREA_MODE, coalesce(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE), 'NaN'::DOUBLE) AS DAYS_LAST_PHONE_CHANGE, coalesce(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE), 'NaN'::DOUBLE) AS AMT_REQ_CREDIT_BUREAU_YEAR, coalesce(CAST(FLAG_DOCUMENT_3 AS DOUBLE), 'NaN'::DOUBLE) AS FLAG_DOCUMENT_3 FROM lab) ON COLUMNS(* EXCLUDE (TARGET)) INTO NAME feature VALUE x
), fill AS (SELECT feature, max(x) FILTER (WHERE NOT isnan(x)) + 1 AS f FROM raw GROUP BY 1),
l AS (SELECT raw.feature, TARGET, CASE WHEN isnan(x) THEN f ELSE x END AS x FROM raw JOIN fill USING (feature)),
e AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
  FROM l GROUP BY feature
), b AS (
  SELECT feature, i AS bin_index, edges[i + 1] AS lower, edges[i + 2] AS upper
  FROM e, range(0, 10) AS r(i) WHERE i + 2 <= len(edges)
), nb AS (
  SELECT b.feature, CAST(b.bin_index AS VARCHAR) AS level, count(l.x) AS rows, coalesce(sum(l.TARGET), 0) AS events
  FROM b LEFT JOIN l ON l.feature = b.feature AND l.x <= b.upper
    AND (l.x > b.lower OR (b.bin_index = 0 AND l.x >= b.lower))
  GROUP BY 1, 2
), sl AS (
  UNPIVOT (SELECT TARGET, coalesce(NAME_CONTRACT_TYPE, 'Missing') AS NAME_CONTRACT_TYPE, coalesce(CODE_GENDER, 'Missing') AS CODE_GENDER, coalesce(FLAG_OWN_CAR, 'Missing') AS FLAG_OWN_CAR, coalesce(FLAG_OWN_REALTY, 'Missing') AS FLAG_OWN_REALTY, coalesce(NAME_TYPE_SUITE, 'Missing') AS NAME_TYPE_SUITE, coalesce(NAME_INCOME_TYPE, 'Missing') AS NAME_INCOME_TYPE, coalesce(NAME_EDUCATION_TYPE, 'Missing') AS NAME_EDUCATION_TYPE, coalesce(NAME_FAMILY_STATUS, 'Missing') AS NAME_FAMILY_STATUS, coalesce(NAME_HOUSING_TYPE, 'Missing') AS NAME_HOUSING_TYPE, coalesce(OCCUPATION_TYPE, 'Missing') AS OCCUPATION_TYPE, coalesce(WEEKDAY_APPR_PROCESS_START, 'Missing') AS WEEKDAY_APPR_PROCESS_START, coalesce(ORGANIZATION_TYPE, 'Missing') AS ORGANIZATION_TYPE, coalesce(FONDKAPREMONT_MODE, 'Missing') AS FONDKAPREMONT_MODE, coalesce(HOUSETYPE_MODE, 'Missing') AS HOUSETYPE_MODE FROM lab) ON COLUMNS(* EXCLUDE (TARGET)) INTO NAME feature VALUE level
), cats AS (
  SELECT feature, level, count(*) AS rows, sum(TARGET) AS events FROM sl GROUP BY 1, 2
  UNION ALL
  SELECT m.feature, 'Missing', 0, 0 FROM (VALUES ('NAME_CONTRACT_TYPE'), ('CODE_GENDER'), ('FLAG_OWN_CAR'), ('FLAG_OWN_REALTY'), ('NAME_TYPE_SUITE'), ('NAME_INCOME_TYPE'), ('NAME_EDUCATION_TYPE'), ('NAME_FAMILY_STATUS'), ('NAME_HOUSING_TYPE'), ('OCCUPATION_TYPE'), ('WEEKDAY_APPR_PROCESS_START'), ('ORGANIZATION_TYPE'), ('FONDKAPREMONT_MODE'), ('HOUSETYPE_MODE')) m(feature)
  WHERE NOT EXISTS (SELECT 1 FROM sl WHERE sl.feature = m.feature AND sl.level = 'Missing')
), allb AS (
  SELECT feature, level, CASE WHEN rows = 0 THEN 1 ELSE rows END AS rows, events FROM nb
  UNION ALL SELECT feature, level, CASE WHEN rows = 0 THEN 1 ELSE rows END, events FROM cats
)
SELECT feature, level, rows, events,
       ln(((events + 1e-10) / (rows + 1e-10)) / ((p.p + 0.5) / (1 - p.p))) AS score
FROM allb, p
