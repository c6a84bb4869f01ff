SELECT a.user_id, a.balance,
  CASE WHEN a.is_blocked THEN 'blocked'
       WHEN EXISTS (SELECT 1 FROM shoppers b WHERE b.user_id = a.user_id) THEN 'buyer'
       WHEN EXISTS (SELECT 1 FROM shops s WHERE s.user_id = a.user_id) THEN 'seller'
       ELSE 'none' END AS role
FROM accounts a
