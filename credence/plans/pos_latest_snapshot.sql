-- Each column's value from the loan's latest month where it is non-null.
SELECT SK_ID_CURR, SK_ID_PREV, max(MONTHS_BALANCE) AS MONTHS_BALANCE,
       arg_max(CNT_INSTALMENT, MONTHS_BALANCE) FILTER (WHERE CNT_INSTALMENT IS NOT NULL) AS CNT_INSTALMENT,
       arg_max(CNT_INSTALMENT_FUTURE, MONTHS_BALANCE) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NOT NULL) AS CNT_INSTALMENT_FUTURE,
       arg_max(NAME_CONTRACT_STATUS, MONTHS_BALANCE) FILTER (WHERE NAME_CONTRACT_STATUS IS NOT NULL) AS NAME_CONTRACT_STATUS,
       arg_max(SK_DPD, MONTHS_BALANCE) FILTER (WHERE SK_DPD IS NOT NULL) AS SK_DPD,
       arg_max(SK_DPD_DEF, MONTHS_BALANCE) FILTER (WHERE SK_DPD_DEF IS NOT NULL) AS SK_DPD_DEF
FROM pos_cash_balance
GROUP BY SK_ID_CURR, SK_ID_PREV
