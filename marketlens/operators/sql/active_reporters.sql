SELECT MIN(username) AS username FROM accounts a
WHERE EXISTS (SELECT 1 FROM complaints c WHERE c.reporting_user_id = a.user_id)
GROUP BY lower(rtrim(username))
