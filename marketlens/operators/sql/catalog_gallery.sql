SELECT l.product_id, p.image_id, l.product_name, l.product_price, s.business_name
FROM listings l LEFT JOIN photos p USING (product_id) LEFT JOIN shops s ON s.user_id = l.seller_id
WHERE l.is_deleted = false
