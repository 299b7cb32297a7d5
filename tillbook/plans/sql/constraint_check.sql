WITH reports AS (
    SELECT 'customer_updates' AS table_name, count(*) AS checked_rows, MAP {
        'customer_id not_null': count(*) FILTER (customer_id IS NULL),
        'customer_id primary_key': count(customer_id) FILTER (holders > 1 OR customer_id IN (
            SELECT customer_id FROM customers)),
        'customer_name max_length': count(*) FILTER (length(customer_name) > 255),
        'email_address max_length': count(*) FILTER (length(email_address) > 255),
        'country max_length': count(*) FILTER (length(country) > 100)} AS counts
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS holders FROM customer_updates)
    UNION ALL
    SELECT 'product_updates', count(*), MAP {
        'product_id not_null': count(*) FILTER (product_id IS NULL),
        'product_id primary_key': count(product_id) FILTER (holders > 1 OR product_id IN (
            SELECT product_id FROM products)),
        'product_name max_length': count(*) FILTER (length(product_name) > 255),
        'category max_length': count(*) FILTER (length(category) > 100),
        'price numeric_range': count(*) FILTER (abs(round(price, 2)) >= 100000000)}
    FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM product_updates)
    UNION ALL
    SELECT 'shipping_details', count(*), MAP {
        'transaction_id not_null': count(*) FILTER (transaction_id IS NULL),
        'shipping_address max_length': count(*) FILTER (length(shipping_address) > 255),
        'city max_length': count(*) FILTER (length(city) > 100),
        'country max_length': count(*) FILTER (length(country) > 100)}
    FROM shipping_details
    UNION ALL
    SELECT 'sales_staging', count(*), MAP {
        'quantity numeric_range': count(*) FILTER (NOT (quantity >= -2147483648.5 AND quantity < 2147483647.5))}
    FROM sales_staging
)
SELECT table_name, split_part(rule.key, ' ', 1) AS column_name, split_part(rule.key, ' ', 2) AS rule_name,
       checked_rows, rule.value AS violations
FROM reports, unnest(map_entries(counts)) rules(rule)
