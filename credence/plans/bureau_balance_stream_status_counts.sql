-- Months per credit by status over distinct (credit, month) rows.
WITH d AS (SELECT DISTINCT * FROM bureau_balance)
SELECT SK_ID_BUREAU, count(*) AS months,
       count(*) FILTER (WHERE STATUS IN ('1','2','3','4','5')) AS arrears_months,
       coalesce(max(CASE WHEN STATUS IN ('1','2','3','4','5') THEN CAST(STATUS AS INT) END), 0) AS worst_status,
       count(*) FILTER (WHERE STATUS = 'C') AS closed_months,
       count(*) FILTER (WHERE STATUS = 'X' OR STATUS IS NULL) AS unknown_months,
       min(MONTHS_BALANCE) AS first_month, max(MONTHS_BALANCE) AS last_month
FROM d GROUP BY SK_ID_BUREAU
