-- Month range, count and status shares per reported credit (repeats count).
SELECT SK_ID_BUREAU,
       min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
       avg(MONTHS_BALANCE) AS MONTHS_BALANCE_MEAN, count(*) AS MONTHS_BALANCE_SIZE,
       avg(CASE WHEN STATUS = '0' THEN 1.0 ELSE 0.0 END) AS STATUS_0_MEAN,
       avg(CASE WHEN STATUS = '1' THEN 1.0 ELSE 0.0 END) AS STATUS_1_MEAN,
       avg(CASE WHEN STATUS = '2' THEN 1.0 ELSE 0.0 END) AS STATUS_2_MEAN,
       avg(CASE WHEN STATUS = '3' THEN 1.0 ELSE 0.0 END) AS STATUS_3_MEAN,
       avg(CASE WHEN STATUS = '4' THEN 1.0 ELSE 0.0 END) AS STATUS_4_MEAN,
       avg(CASE WHEN STATUS = '5' THEN 1.0 ELSE 0.0 END) AS STATUS_5_MEAN,
       avg(CASE WHEN STATUS = 'C' THEN 1.0 ELSE 0.0 END) AS STATUS_C_MEAN,
       avg(CASE WHEN STATUS = 'X' THEN 1.0 ELSE 0.0 END) AS STATUS_X_MEAN,
       avg(CASE WHEN STATUS IS NULL THEN 1.0 ELSE 0.0 END) AS STATUS_nan_MEAN
FROM bureau_balance
GROUP BY SK_ID_BUREAU
