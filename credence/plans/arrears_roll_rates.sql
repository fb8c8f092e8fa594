WITH months AS (
    SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, coalesce(STATUS, 'nan') AS status FROM bureau_balance
), moves AS (
    SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions
    FROM months a JOIN months b ON b.SK_ID_BUREAU = a.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
    GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_status) AS share FROM moves
