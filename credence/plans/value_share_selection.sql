WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET))::VARCHAR FROM application_train)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
), counts AS (
    -- Negative zero is zero.
    SELECT column_name, if(value = '-0.0', '0.0', value) AS value, count(*) AS n FROM cells WHERE value <> 'nan' GROUP BY 1, 2
), shares AS (
    SELECT column_name, n / sum(n) OVER (PARTITION BY column_name) AS share FROM counts
)
SELECT column_name, count(*) AS distinct_values, var_samp(share) AS share_variance,
       coalesce(var_samp(share) > 0.01, false)::INT AS kept
FROM shares GROUP BY column_name
