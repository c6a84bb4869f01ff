WITH RECURSIVE ev AS (
  SELECT DISTINCT ON (event_id) event_id, ts, user_id, kind, amount FROM wallet_events ORDER BY event_id),
req AS (
  SELECT e.*, a.balance AS opening,
         row_number() OVER (PARTITION BY e.user_id ORDER BY e.ts, e.event_id) AS rn
  FROM ev e JOIN accounts a USING (user_id)),
walk AS (
  SELECT event_id, user_id, rn,
         (kind = 'deposit' AND amount > 0) OR (kind = 'withdraw' AND amount > 0 AND amount <= opening) AS accepted,
         CAST(CASE WHEN kind = 'deposit' AND amount > 0 THEN opening + amount
                   WHEN kind = 'withdraw' AND amount > 0 AND amount <= opening THEN opening - amount
                   ELSE opening END AS DECIMAL(18,2)) AS balance_after
  FROM req WHERE rn = 1
  UNION ALL
  SELECT r.event_id, r.user_id, r.rn,
         coalesce((r.kind = 'deposit' AND r.amount > 0) OR (r.kind = 'withdraw' AND r.amount > 0 AND r.amount <= w.balance_after), false),
         CAST(CASE WHEN r.kind = 'deposit' AND r.amount > 0 THEN w.balance_after + r.amount
                   WHEN r.kind = 'withdraw' AND r.amount > 0 AND r.amount <= w.balance_after THEN w.balance_after - r.amount
                   ELSE w.balance_after END AS DECIMAL(18,2))
  FROM walk w JOIN req r ON r.user_id = w.user_id AND r.rn = w.rn + 1)
SELECT event_id, user_id, coalesce(accepted, false) AS accepted, balance_after FROM walk
UNION ALL
SELECT event_id, user_id, false, NULL::DECIMAL(18,2) FROM ev e
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = e.user_id)
