-- Per applicant of either table: status mix, two ratios, amount statistics.
WITH apps AS (
  SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
), p AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NULLIF(NAME_CONTRACT_STATUS, 'XNA') AS st, AMT_CREDIT,
         AMT_APPLICATION / NULLIF(AMT_CREDIT, 0) AS a, AMT_ANNUITY / NULLIF(AMT_CREDIT, 0) AS r
  FROM previous_application
), g AS (
  SELECT SK_ID_CURR, count(*) AS PREV_COUNT,
    avg(CASE WHEN st = 'Approved' THEN 1.0 ELSE 0.0 END) AS PREV_APPROVED_PERC,
    avg(CASE WHEN st = 'Refused' THEN 1.0 ELSE 0.0 END) AS PREV_REFUSED_PERC,
    avg(CASE WHEN st = 'Canceled' THEN 1.0 ELSE 0.0 END) AS PREV_CANCELED_PERC,
    avg(CASE WHEN st = 'Unused offer' THEN 1.0 ELSE 0.0 END) AS PREV_UNUSED_PERC,
    min(a) AS APP_CREDIT_PERC_MIN, max(a) AS APP_CREDIT_PERC_MAX, avg(a) AS APP_CREDIT_PERC_MEAN,
    var_samp(a) AS APP_CREDIT_PERC_VAR, coalesce(sum(a), 0) AS APP_CREDIT_PERC_SUM,
    min(r) AS RATIO_ANNUITY_TO_CREDIT_MIN, max(r) AS RATIO_ANNUITY_TO_CREDIT_MAX,
    avg(r) AS RATIO_ANNUITY_TO_CREDIT_MEAN, var_samp(r) AS RATIO_ANNUITY_TO_CREDIT_VAR,
    coalesce(sum(r), 0) AS RATIO_ANNUITY_TO_CREDIT_SUM,
    min(AMT_CREDIT) AS AMT_CREDIT_MIN, max(AMT_CREDIT) AS AMT_CREDIT_MAX, avg(AMT_CREDIT) AS AMT_CREDIT_MEAN,
    var_samp(AMT_CREDIT) AS AMT_CREDIT_VAR, coalesce(sum(AMT_CREDIT), 0) AS AMT_CREDIT_SUM,
    arg_max(st, SK_ID_PREV) AS PREV_LAST_STATUS
  FROM p GROUP BY SK_ID_CURR
)
SELECT apps.SK_ID_CURR, coalesce(PREV_COUNT, 0) AS PREV_COUNT, PREV_APPROVED_PERC,
  PREV_REFUSED_PERC, PREV_CANCELED_PERC, PREV_UNUSED_PERC, APP_CREDIT_PERC_MIN, APP_CREDIT_PERC_MAX,
  APP_CREDIT_PERC_MEAN, APP_CREDIT_PERC_VAR, APP_CREDIT_PERC_SUM, RATIO_ANNUITY_TO_CREDIT_MIN,
  RATIO_ANNUITY_TO_CREDIT_MAX, RATIO_ANNUITY_TO_CREDIT_MEAN, RATIO_ANNUITY_TO_CREDIT_VAR,
  RATIO_ANNUITY_TO_CREDIT_SUM, AMT_CREDIT_MIN, AMT_CREDIT_MAX, AMT_CREDIT_MEAN, AMT_CREDIT_VAR,
  AMT_CREDIT_SUM, PREV_LAST_STATUS
FROM apps LEFT JOIN g ON apps.SK_ID_CURR = g.SK_ID_CURR
