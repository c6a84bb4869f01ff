SELECT f.user_id, f.product_id, p.image_id, l.product_name, l.product_price, s.business_name, f.favorite_date
FROM favorites f JOIN listings l USING (product_id) JOIN shops s ON s.user_id = l.seller_id
LEFT JOIN photos p ON p.product_id = f.product_id
