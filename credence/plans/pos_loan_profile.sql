-- Per loan number statistics and status mode (ties to the smallest value).
WITH counts AS (
  SELECT SK_ID_PREV, NAME_CONTRACT_STATUS AS s, count(*) AS n
  FROM pos_cash_balance WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY 1, 2
), modes AS (
  SELECT SK_ID_PREV, arg_min(s, (-n, s)) AS st_mode FROM counts GROUP BY 1
)
SELECT p.SK_ID_PREV, min(SK_ID_CURR) AS SK_ID_CURR,
  min(MONTHS_BALANCE) AS MONTHS_BALANCE_min, max(MONTHS_BALANCE) AS MONTHS_BALANCE_max,
  avg(MONTHS_BALANCE) AS MONTHS_BALANCE_mean, coalesce(sum(MONTHS_BALANCE), 0) AS MONTHS_BALANCE_sum,
  min(CNT_INSTALMENT_FUTURE) AS CNT_INSTALMENT_FUTURE_min, max(CNT_INSTALMENT_FUTURE) AS CNT_INSTALMENT_FUTURE_max,
  avg(CNT_INSTALMENT_FUTURE) AS CNT_INSTALMENT_FUTURE_mean, coalesce(sum(CNT_INSTALMENT_FUTURE), 0) AS CNT_INSTALMENT_FUTURE_sum,
  min(SK_DPD) AS SK_DPD_min, max(SK_DPD) AS SK_DPD_max, avg(SK_DPD) AS SK_DPD_mean,
  coalesce(sum(SK_DPD), 0) AS SK_DPD_sum,
  any_value(m.st_mode) AS NAME_CONTRACT_STATUS_mode,
  count(DISTINCT NAME_CONTRACT_STATUS) AS NAME_CONTRACT_STATUS_nunique,
  count(NAME_CONTRACT_STATUS) AS NAME_CONTRACT_STATUS_count
FROM pos_cash_balance p LEFT JOIN modes m ON p.SK_ID_PREV = m.SK_ID_PREV
GROUP BY p.SK_ID_PREV
