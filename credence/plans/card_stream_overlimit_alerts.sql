-- One alert per distinct card month over a positive limit.
SELECT DISTINCT SK_ID_PREV, MONTHS_BALANCE, SK_ID_CURR, AMT_BALANCE, AMT_CREDIT_LIMIT_ACTUAL,
       AMT_BALANCE - AMT_CREDIT_LIMIT_ACTUAL AS over_limit
FROM credit_card_balance
WHERE AMT_CREDIT_LIMIT_ACTUAL > 0 AND AMT_BALANCE > AMT_CREDIT_LIMIT_ACTUAL
