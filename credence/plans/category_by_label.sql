-- Latest loan status by the applicant's label.
WITH snap AS (
  SELECT SK_ID_CURR, SK_ID_PREV,
         arg_max(NAME_CONTRACT_STATUS, MONTHS_BALANCE) FILTER (WHERE NAME_CONTRACT_STATUS IS NOT NULL) AS st
  FROM pos_cash_balance GROUP BY 1, 2
)
SELECT st AS NAME_CONTRACT_STATUS, a.TARGET, count(*) AS loans
FROM snap JOIN application_train a USING (SK_ID_CURR) WHERE a.TARGET IS NOT NULL
GROUP BY 1, 2
