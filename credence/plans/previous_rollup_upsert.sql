-- Status rollup of the whole earlier-application table.
SELECT SK_ID_CURR, count(*) AS applications,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS approved,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS refused,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Canceled') AS canceled,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Unused offer') AS unused,
       max(DAYS_DECISION) AS last_decision_day
FROM previous_application GROUP BY SK_ID_CURR
