SELECT MAX(product_price) AS max_price, MIN(product_price) AS min_price FROM listings
