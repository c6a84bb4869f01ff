SELECT r.user_id, a.username, COUNT(*) AS reviews_count
FROM reviews r JOIN accounts a USING (user_id)
GROUP BY r.user_id, a.username
ORDER BY reviews_count DESC, user_id
LIMIT 10
