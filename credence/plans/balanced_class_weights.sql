-- n / (2 n_c) per label class.
SELECT TARGET, count(*) AS rows, (SELECT count(*) FROM application_train WHERE TARGET IS NOT NULL) / (2.0 * count(*)) AS weight
FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET
