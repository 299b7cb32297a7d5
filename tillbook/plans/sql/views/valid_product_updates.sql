-- Product updates that fit the dimension, with prices in whole cents.
SELECT DISTINCT * REPLACE (try_cast(round(price, 2) AS DECIMAL(10,2)) AS price)
FROM product_updates u
WHERE (product_id IS NULL OR length(product_name) > 255 OR length(category) > 100
       OR abs(round(u.price, 2)) >= 100000000) IS NOT TRUE
