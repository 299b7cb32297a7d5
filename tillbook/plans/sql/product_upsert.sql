-- uses: valid_product_updates
SELECT product_id, product_name, price, category, update_id AS last_update_id,
       if(product_id IN (SELECT product_id FROM products), 'updated', 'inserted') AS merge_action
FROM valid_product_updates
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1
UNION ALL
SELECT *, NULL, 'kept' FROM products ANTI JOIN valid_product_updates USING (product_id)
