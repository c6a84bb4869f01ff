SELECT user_id FROM shoppers INTERSECT SELECT user_id FROM shops
