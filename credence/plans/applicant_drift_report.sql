WITH cells AS (
    SELECT feature, value, 0 AS new FROM (SELECT COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET))::VARCHAR FROM application_train)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
    UNION ALL
    SELECT feature, value, 1 FROM (SELECT COLUMNS(* EXCLUDE (SK_ID_CURR))::VARCHAR FROM application_test)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
), clean AS (
    SELECT feature, new, nullif(value, 'nan') AS value FROM cells
), texts AS (
    SELECT column_name AS feature FROM (DESCRIBE application_test) WHERE column_type = 'VARCHAR'
), edges AS (
    SELECT feature, list_distinct(quantile_cont(value::DOUBLE, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])) AS edges
    FROM clean WHERE new = 0 AND value IS NOT NULL AND feature NOT IN (SELECT feature FROM texts) GROUP BY feature
), binned AS (
    SELECT feature, new, value, CASE
        WHEN value IS NULL OR feature IN (SELECT feature FROM texts) THEN value
        ELSE len(list_filter(edges, lambda e: e < value::DOUBLE AND e > list_min(edges) AND e < list_max(edges)))::VARCHAR END AS bin
    FROM clean LEFT JOIN edges USING (feature)
), shares AS (
    SELECT feature, bin, count(*) FILTER (new = 0) / (SELECT count(*) FROM application_train) AS t,
           count(*) FILTER (new = 1) / (SELECT count(*) FROM application_test) AS s
    FROM binned GROUP BY ALL
), fresh AS (
    SELECT feature, count(*) FILTER (n = 0) AS new_values
    FROM (SELECT feature, value, count(*) FILTER (new = 0) AS n FROM clean WHERE value IS NOT NULL GROUP BY ALL) GROUP BY feature
)
SELECT feature, sum((greatest(s, 0.0001) - greatest(t, 0.0001)) * ln(greatest(s, 0.0001) / greatest(t, 0.0001))) AS psi,
       coalesce(sum(t) FILTER (bin IS NULL), 0) AS train_missing, coalesce(sum(s) FILTER (bin IS NULL), 0) AS test_missing,
       coalesce(any_value(new_values), 0) AS new_values
FROM shares LEFT JOIN fresh USING (feature) GROUP BY feature
