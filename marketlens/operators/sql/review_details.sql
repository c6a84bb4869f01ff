SELECT r.review_id, r.star_count, r.review_content, r.post_date, a.username, a.name
FROM reviews r JOIN accounts a USING (user_id)
