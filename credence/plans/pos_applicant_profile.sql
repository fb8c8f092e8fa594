-- Per applicant number statistics (loan id included) and status mode.
WITH counts AS (
  SELECT SK_ID_CURR, NAME_CONTRACT_STATUS AS s, count(*) AS n
  FROM pos_cash_balance WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY 1, 2
), modes AS (
  SELECT SK_ID_CURR, arg_min(s, (-n, s)) AS st_mode FROM counts GROUP BY 1
)
SELECT p.SK_ID_CURR,
  min(SK_ID_PREV) AS SK_ID_PREV_min, max(SK_ID_PREV) AS SK_ID_PREV_max,
  avg(SK_ID_PREV) AS SK_ID_PREV_mean, coalesce(sum(SK_ID_PREV), 0) AS SK_ID_PREV_sum,
  min(MONTHS_BALANCE) AS MONTHS_BALANCE_min, max(MONTHS_BALANCE) AS MONTHS_BALANCE_max,
  avg(MONTHS_BALANCE) AS MONTHS_BALANCE_mean, coalesce(sum(MONTHS_BALANCE), 0) AS MONTHS_BALANCE_sum,
  min(SK_DPD) AS SK_DPD_min, max(SK_DPD) AS SK_DPD_max, avg(SK_DPD) AS SK_DPD_mean,
  coalesce(sum(SK_DPD), 0) AS SK_DPD_sum,
  any_value(m.st_mode) AS NAME_CONTRACT_STATUS_mode,
  count(DISTINCT NAME_CONTRACT_STATUS) AS NAME_CONTRACT_STATUS_nunique,
  count(NAME_CONTRACT_STATUS) AS NAME_CONTRACT_STATUS_count
FROM pos_cash_balance p LEFT JOIN modes m ON p.SK_ID_CURR = m.SK_ID_CURR
GROUP BY p.SK_ID_CURR
