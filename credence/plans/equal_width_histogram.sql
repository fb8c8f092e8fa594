-- Twenty equal-width bins between each numeric POS column's min and max.
WITH l AS (
  UNPIVOT (SELECT CAST(MONTHS_BALANCE AS DOUBLE) AS MONTHS_BALANCE, CNT_INSTALMENT, CNT_INSTALMENT_FUTURE,
                  CAST(SK_DPD AS DOUBLE) AS SK_DPD, CAST(SK_DPD_DEF AS DOUBLE) AS SK_DPD_DEF FROM pos_cash_balance)
  ON COLUMNS(*) INTO NAME column_name VALUE x
), r AS (SELECT column_name, min(x) AS m, max(x) AS top, (max(x) - min(x)) / 20 AS w FROM l GROUP BY 1),
g AS (SELECT column_name, i AS bin, m + i * w AS lower, m + (i + 1) * w AS upper, m, w, top FROM r, range(0, 20) t(i)),
b AS (
  SELECT l.column_name,
    CASE WHEN r.w = 0 THEN 0
         ELSE least(19, (SELECT count(*) FROM range(1, 20) e(j) WHERE l.x >= r.m + e.j * r.w)) END AS bin
  FROM l JOIN r USING (column_name)
)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lower, g.upper,
       (SELECT count(*) FROM b WHERE b.column_name = g.column_name AND b.bin = g.bin) AS rows
FROM g
