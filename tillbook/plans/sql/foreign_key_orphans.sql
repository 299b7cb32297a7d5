SELECT child_table, column_name, missing_id, count(*) AS child_rows
FROM (
    SELECT 'sales_transactions' AS child_table, 'customer_id' AS column_name, customer_id AS missing_id
    FROM sales_transactions ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'sales_transactions', 'product_id', product_id FROM sales_transactions ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'shipping_details', 'transaction_id', transaction_id
    FROM shipping_details ANTI JOIN sales_transactions USING (transaction_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
