WITH receipts AS (
    SELECT INSTALMENT_ID, DAYS_ENTRY_PAYMENT AS day, PAID_CENTS,
           sum(PAID_CENTS) OVER (PARTITION BY INSTALMENT_ID ORDER BY DAYS_ENTRY_PAYMENT) AS so_far
    FROM (SELECT DISTINCT * FROM payment_receipts)
)
SELECT s.INSTALMENT_ID, s.SK_ID_PREV, s.SK_ID_CURR, s.DUE_CENTS, count(r.day) AS receipts,
       coalesce(sum(r.PAID_CENTS), 0)::BIGINT AS paid_cents,
       min(r.day) FILTER (r.so_far >= s.DUE_CENTS) AS settled_day,
       min(r.day) FILTER (r.so_far >= s.DUE_CENTS) - s.DAYS_INSTALMENT AS days_late
FROM instalment_schedule s LEFT JOIN receipts r USING (INSTALMENT_ID)
GROUP BY s.INSTALMENT_ID, s.SK_ID_PREV, s.SK_ID_CURR, s.DUE_CENTS, s.DAYS_INSTALMENT
