-- Event percentage per applicant category against limits of 8.2.
WITH l AS (
  UNPIVOT (SELECT TARGET, COLUMNS(lambda c: c IN ('NAME_CONTRACT_TYPE','CODE_GENDER','FLAG_OWN_CAR','FLAG_OWN_REALTY',
      'NAME_TYPE_SUITE','NAME_INCOME_TYPE','NAME_EDUCATION_TYPE','NAME_FAMILY_STATUS','NAME_HOUSING_TYPE',
      'OCCUPATION_TYPE','WEEKDAY_APPR_PROCESS_START','ORGANIZATION_TYPE','FONDKAPREMONT_MODE','HOUSETYPE_MODE'))
           FROM application_train WHERE TARGET IS NOT NULL)
  ON COLUMNS(* EXCLUDE (TARGET)) INTO NAME "column" VALUE category
), g AS (
  SELECT "column", category, count(*) AS rows, sum(TARGET) AS events FROM l
  WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT "column", category, rows, events, round_even(100.0 * events / rows, 1) AS rate,
       CASE WHEN events > 0 AND round_even(100.0 * events / rows, 1) >= 8.2 THEN 1 ELSE 0 END AS high_risk,
       CASE WHEN events > 0 AND round_even(100.0 * events / rows, 1) <= 8.2 THEN 1 ELSE 0 END AS low_risk
FROM g
