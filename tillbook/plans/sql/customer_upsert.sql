-- uses: valid_customer_updates
SELECT customer_id, customer_name, email_address, country, update_id AS last_update_id,
       if(customer_id IN (SELECT customer_id FROM customers), 'updated', 'inserted') AS merge_action
FROM valid_customer_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
UNION ALL
SELECT *, NULL, 'kept' FROM customers ANTI JOIN valid_customer_updates USING (customer_id)
