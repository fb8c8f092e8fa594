-- Sample variance of category shares of each string column (threshold 0.01).
WITH l AS (
  UNPIVOT (SELECT COLUMNS(lambda c: c IN ('NAME_CONTRACT_TYPE','WEEKDAY_APPR_PROCESS_START','FLAG_LAST_APPL_PER_CONTRACT',
      'NAME_CASH_LOAN_PURPOSE','NAME_CONTRACT_STATUS','NAME_PAYMENT_TYPE','CODE_REJECT_REASON','NAME_CLIENT_TYPE',
      'NAME_GOODS_CATEGORY','NAME_PORTFOLIO','CHANNEL_TYPE','NAME_SELLER_INDUSTRY','NAME_YIELD_GROUP',
      'PRODUCT_COMBINATION')) FROM previous_application)
  ON COLUMNS(*) INTO NAME column_name VALUE v
), c AS (SELECT column_name, v, count(*) AS n FROM l WHERE v IS NOT NULL GROUP BY 1, 2),
s AS (SELECT column_name, n / sum(n) OVER (PARTITION BY column_name) AS share FROM c)
SELECT column_name, count(*) AS n_categories, var_samp(share) AS share_variance,
       CASE WHEN var_samp(share) < 0.01 THEN 1 ELSE 0 END AS dropped
FROM s GROUP BY column_name
