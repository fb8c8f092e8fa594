WITH credits AS (
    SELECT SK_ID_CURR, MONTHS_BALANCE, count(*) AS outside_credits,
           count(*) FILTER (STATUS IN ('1', '2', '3', '4', '5')) AS outside_arrears
    FROM (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance)
    JOIN (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM bureau) USING (SK_ID_BUREAU)
    GROUP BY ALL
), loans AS (
    SELECT SK_ID_CURR, MONTHS_BALANCE, count(*) AS pos_loans, max(SK_DPD) AS loan_dpd
    FROM (SELECT DISTINCT * FROM pos_cash_balance) GROUP BY ALL
), plastic AS (
    SELECT SK_ID_CURR, MONTHS_BALANCE, count(*) AS cards, sum(AMT_BALANCE) AS card_balance,
           sum(AMT_CREDIT_LIMIT_ACTUAL) AS card_limit, max(SK_DPD) AS card_dpd
    FROM (SELECT DISTINCT * FROM credit_card_balance) GROUP BY ALL
), months AS (
    SELECT SK_ID_CURR, MONTHS_BALANCE, coalesce(outside_credits, 0) AS outside_credits,
           coalesce(outside_arrears, 0) AS outside_arrears, coalesce(pos_loans, 0) AS pos_loans,
           coalesce(cards, 0) AS cards, card_balance, card_limit, greatest(loan_dpd, card_dpd) AS worst_dpd
    FROM credits FULL JOIN loans USING (SK_ID_CURR, MONTHS_BALANCE) FULL JOIN plastic USING (SK_ID_CURR, MONTHS_BALANCE)
)
SELECT m.*, (SELECT max(e.worst_dpd) FROM months e WHERE e.SK_ID_CURR = m.SK_ID_CURR
             AND e.MONTHS_BALANCE BETWEEN m.MONTHS_BALANCE - 2 AND m.MONTHS_BALANCE) AS worst_dpd_3m
FROM months m
