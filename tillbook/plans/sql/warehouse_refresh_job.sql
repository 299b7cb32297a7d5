-- uses: staged_sales, customer_upsert, product_upsert
WITH prices AS (
    SELECT 1 AS cycle_no, product_id, price FROM products UNION ALL SELECT 2, product_id, price FROM product_upsert
), buyers AS (
    SELECT 1 AS cycle_no, customer_id FROM customers UNION ALL SELECT 2, customer_id FROM customer_upsert
), stored AS (
    SELECT 0 AS added_in, product_id, purchase_date, quantity_purchased FROM sales_transactions
    UNION ALL
    SELECT min(cycle_no), product_id, purchase_date, quantity_purchased
    FROM staged_sales s JOIN prices USING (product_id) LEFT JOIN buyers b USING (cycle_no, customer_id)
    WHERE fits AND (s.customer_id IS NULL OR b.customer_id IS NOT NULL)
    GROUP BY staging_id, product_id, purchase_date, quantity_purchased
), monthly AS (
    SELECT cycle_no, date_trunc('month', purchase_date)::DATE AS month_of_transaction, count(*) AS total_transactions,
           sum(price::DECIMAL(21,2) * quantity_purchased)::DECIMAL(31,2) AS total_sales_amount,
           count(*) FILTER (added_in = cycle_no) AS added_transactions
    FROM stored JOIN prices USING (product_id)
    WHERE added_in <= cycle_no
    GROUP BY ALL
)
SELECT cycle_no, month_of_transaction, total_transactions, total_sales_amount,
       ((sign(cents) * ((2 * abs(cents) * 10000000000 + months) // (2 * months)))::DECIMAL(34,0)
           * 0.000000000001)::DECIMAL(34,12) AS three_month_moving_avg,
       added_transactions
FROM (
    SELECT *, (sum(total_sales_amount) OVER w * 100)::HUGEINT AS cents, count(total_sales_amount) OVER w AS months
    FROM monthly
    WINDOW w AS (PARTITION BY cycle_no ORDER BY month_of_transaction NULLS LAST ROWS 2 PRECEDING)
)
