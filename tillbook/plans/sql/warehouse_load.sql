-- uses: placed_facts
SELECT table_name, if(too_long, 'rejected', place) AS partition_name, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT table_name, id, day, too_long, partition_name AS place FROM placed_facts
    UNION ALL
    SELECT 'customers', customer_id, NULL,
           length(customer_name) > 255 OR length(email_address) > 255 OR length(country) > 100, 'all'
    FROM customers
    UNION ALL
    SELECT 'products', product_id, NULL, length(product_name) > 255 OR length(category) > 100, 'all' FROM products
)
GROUP BY ALL
