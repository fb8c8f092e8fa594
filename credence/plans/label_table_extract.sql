-- One row per labelled applicant.
SELECT SK_ID_CURR, max(TARGET) AS TARGET
FROM application_train WHERE TARGET IS NOT NULL GROUP BY SK_ID_CURR
