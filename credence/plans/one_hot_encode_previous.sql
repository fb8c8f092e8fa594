-- One 0/1 flag per (application, string column value or missing), after nulling 'XNA'.
WITH l AS (
  UNPIVOT (SELECT SK_ID_PREV, COLUMNS(lambda c: c IN ('NAME_CONTRACT_TYPE','WEEKDAY_APPR_PROCESS_START','FLAG_LAST_APPL_PER_CONTRACT',
      'NAME_CASH_LOAN_PURPOSE','NAME_CONTRACT_STATUS','NAME_PAYMENT_TYPE','CODE_REJECT_REASON','NAME_CLIENT_TYPE',
      'NAME_GOODS_CATEGORY','NAME_PORTFOLIO','CHANNEL_TYPE','NAME_SELLER_INDUSTRY','NAME_YIELD_GROUP',
      'PRODUCT_COMBINATION')) FROM previous_application)
  ON COLUMNS(* EXCLUDE (SK_ID_PREV)) INTO NAME source_column VALUE v
), lv AS (SELECT SK_ID_PREV, source_column, NULLIF(v, 'XNA') AS v FROM l),
vocab AS (
  SELECT DISTINCT source_column, v FROM lv WHERE v IS NOT NULL
  UNION ALL SELECT DISTINCT source_column, NULL FROM lv
), ids AS (SELECT SK_ID_PREV FROM previous_application)
SELECT ids.SK_ID_PREV, vocab.source_column || '_' || coalesce(vocab.v, 'nan') AS dummy, vocab.source_column,
       CASE WHEN (vocab.v IS NULL AND lv.v IS NULL) OR lv.v = vocab.v THEN 1 ELSE 0 END AS flag
FROM ids CROSS JOIN vocab
LEFT JOIN lv ON lv.SK_ID_PREV = ids.SK_ID_PREV AND lv.source_column = vocab.source_column
