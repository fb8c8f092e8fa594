-- Equal-frequency (q = 10) right-closed bins of each numeric applicant column.
WITH l AS (
  UNPIVOT (SELECT CAST(CNT_CHILDREN AS DOUBLE) AS CNT_CHILDREN, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS AMT_INCOME_TOTAL, CAST(AMT_CREDIT AS DOUBLE) AS AMT_CREDIT, CAST(AMT_ANNUITY AS DOUBLE) AS AMT_ANNUITY, CAST(AMT_GOODS_PRICE AS DOUBLE) AS AMT_GOODS_PRICE, CAST(REGION_POPULATION_RELATIVE AS DOUBLE) AS REGION_POPULATION_RELATIVE, CAST(DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH, CAST(DAYS_EMPLOYED AS DOUBLE) AS DAYS_EMPLOYED, CAST(DAYS_REGISTRATION AS DOUBLE) AS DAYS_REGISTRATION, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS DAYS_ID_PUBLISH, CAST(OWN_CAR_AGE AS DOUBLE) AS OWN_CAR_AGE, CAST(FLAG_MOBIL AS DOUBLE) AS FLAG_MOBIL, CAST(FLAG_EMAIL AS DOUBLE) AS FLAG_EMAIL, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS CNT_FAM_MEMBERS, CAST(REGION_RATING_CLIENT AS DOUBLE) AS REGION_RATING_CLIENT, CAST(HOUR_APPR_PROCESS_START AS DOUBLE) AS HOUR_APPR_PROCESS_START, CAST(EXT_SOURCE_1 AS DOUBLE) AS EXT_SOURCE_1, CAST(EXT_SOURCE_2 AS DOUBLE) AS EXT_SOURCE_2, CAST(EXT_SOURCE_3 AS DOUBLE) AS EXT_SOURCE_3, CAST(APARTMENTS_AVG AS DOUBLE) AS APARTMENTS_AVG, CAST(TOTALAREA_MODE AS DOUBLE) AS TOTALAREA_MODE, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS DAYS_LAST_PHONE_CHANGE, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_YEAR, CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS FLAG_DOCUMENT_3 FROM application_train)
  ON COLUMNS(*) INTO NAME feature VALUE x
), e AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
  FROM l WHERE x IS NOT NULL GROUP BY feature
), b AS (
  SELECT feature, i AS bin_index, edges[i + 1] AS lower, edges[i + 2] AS upper
  FROM e, range(0, 10) AS r(i) WHERE i + 2 <= len(edges)
)
SELECT b.feature, CAST(b.bin_index AS INTEGER) AS bin_index, b.lower, b.upper,
       count(l.x) AS rows
FROM b LEFT JOIN l ON l.feature = b.feature AND l.x <= b.upper
  AND (l.x > b.lower OR (b.bin_index = 0 AND l.x >= b.lower))
GROUP BY 1, 2, 3, 4
