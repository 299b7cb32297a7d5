-- uses: customer_upsert
SELECT * EXCLUDE (merge_action) FROM customer_upsert
