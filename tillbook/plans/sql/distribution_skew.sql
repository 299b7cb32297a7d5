WITH sizes AS (
    SELECT column_name, key_value, count(*) AS size
    FROM (SELECT transaction_id::TEXT AS transaction_id, customer_id::TEXT AS customer_id,
                 product_id::TEXT AS product_id, purchase_date::TEXT AS purchase_date FROM sales_transactions)
    UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (transaction_id, customer_id, product_id, purchase_date))
    GROUP BY ALL
)
SELECT column_name, count(size) AS group_count,
       coalesce(sum(size) FILTER (key_value IS NULL), 0)::BIGINT AS null_rows,
       max(size) AS largest_group, max(size) / sum(size) AS largest_share, max(size) / avg(size) AS skew_ratio
FROM unnest(['transaction_id', 'customer_id', 'product_id', 'purchase_date']) candidates(column_name)
LEFT JOIN sizes USING (column_name)
GROUP BY ALL
