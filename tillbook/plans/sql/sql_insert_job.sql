WITH offered_customers AS (
    SELECT customer_id,
           (customer_id IS NULL OR length(customer_name) > 255 OR length(email_address) > 255 OR length(country) > 100
            OR count(*) OVER (PARTITION BY customer_id) > 1 OR customer_id IN (SELECT customer_id FROM customers)
           ) IS TRUE AS bad
    FROM customer_updates
), customers_1 AS (
    SELECT customer_id FROM customers
    UNION ALL SELECT customer_id FROM offered_customers QUALIFY NOT bool_or(bad) OVER ()
), missing_customers AS (
    SELECT customer_id FROM sales_transactions WHERE customer_id IS NOT NULL EXCEPT SELECT * FROM customers_1
), offered_sales AS (
    SELECT statement_no, try_cast(round_even(quantity, 0) AS INT) AS units,
           (quantity >= -2147483648.5 AND quantity < 2147483647.5) IS FALSE AS bad
    FROM sales_staging, unnest([3, 4]) numbers(statement_no)
    WHERE statement_no = 3 OR quantity BETWEEN 1 AND 11
), all_sales AS (
    SELECT 0 AS added_by, transaction_id, quantity_purchased FROM sales_transactions
    UNION ALL
    SELECT statement_no,
           (SELECT coalesce(max(transaction_id), 0) FROM sales_transactions)
               + row_number() OVER (ORDER BY statement_no),
           units
    FROM (FROM offered_sales QUALIFY NOT bool_or(bad) OVER (PARTITION BY statement_no))
), unshipped AS (
    SELECT transaction_id FROM all_sales EXCEPT SELECT transaction_id FROM shipping_details
), selected AS (
    SELECT 1 AS statement_no, bad FROM offered_customers
    UNION ALL SELECT 2, false FROM missing_customers
    UNION ALL SELECT statement_no, bad FROM offered_sales
    UNION ALL SELECT 5, false FROM unshipped
), afterwards AS (
    SELECT 1 AS statement_no, customer_id AS id, NULL::INT AS units FROM customers_1
    UNION ALL SELECT 2, *, NULL FROM (FROM customers_1 UNION ALL FROM missing_customers)
    UNION ALL SELECT 3, transaction_id, quantity_purchased FROM all_sales WHERE added_by <= 3
    UNION ALL SELECT 4, transaction_id, quantity_purchased FROM all_sales
    UNION ALL SELECT 5, *, NULL FROM (SELECT transaction_id FROM shipping_details UNION ALL FROM unshipped)
), statements AS (
    SELECT statement_no, count(bad) AS selected_rows, count(*) FILTER (bad) AS bad_rows
    FROM unnest([1, 2, 3, 4, 5]) numbers(statement_no) LEFT JOIN selected USING (statement_no)
    GROUP BY ALL
)
SELECT statement_no, selected_rows, bad_rows, if(bad_rows = 0, selected_rows, 0) AS inserted_rows,
       count(id) AS rows_after, count(DISTINCT id) AS distinct_ids, max(id) AS max_id,
       sum(units)::BIGINT AS quantity_total
FROM statements LEFT JOIN afterwards USING (statement_no)
GROUP BY ALL
