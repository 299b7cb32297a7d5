-- uses: priced_sales
WITH totals AS (
    SELECT customer_id, month_of_transaction, count(*) AS total_transactions,
           sum(line_amount)::DECIMAL(31,2) AS total_sales
    FROM priced_sales WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY ALL
), framed AS (
    SELECT m.*, (coalesce(sum(o.total_sales), 0) * 100)::HUGEINT AS cents, 3 AS months
    FROM totals m JOIN totals o
      ON m.customer_id = o.customer_id
     AND date_diff('month', o.month_of_transaction, m.month_of_transaction) BETWEEN 0 AND 2
    GROUP BY ALL
)
SELECT * EXCLUDE (cents, months),
       ((sign(cents) * ((2 * abs(cents) * 10000000000 + months) // (2 * months)))::DECIMAL(34,0)
           * 0.000000000001)::DECIMAL(34,12) AS three_month_moving_avg
FROM framed
