SELECT c.report_id, a.username AS reporting_username, c.reported_user_id, b.username AS reported_username,
       c.description, c.report_date
FROM complaints c JOIN accounts a ON a.user_id = c.reporting_user_id
JOIN accounts b ON b.user_id = c.reported_user_id
WHERE c.reported_user_id IN (SELECT reported_user_id FROM complaints
  WHERE reported_user_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2)
