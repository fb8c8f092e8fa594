-- Applications of the same applicant sharing a contract status.
SELECT SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_STATUS,
       CASE WHEN NAME_CONTRACT_STATUS IS NOT NULL
            THEN count(*) OVER (PARTITION BY SK_ID_CURR, NAME_CONTRACT_STATUS) END AS same_status_count
FROM previous_application
