-- Customer updates that fit the dimension.
SELECT DISTINCT *
FROM customer_updates
WHERE (customer_id IS NULL OR length(customer_name) > 255 OR length(email_address) > 255
       OR length(country) > 100) IS NOT TRUE
