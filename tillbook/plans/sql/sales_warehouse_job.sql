-- uses: priced_sales
WITH totals AS (
    SELECT month_of_transaction, count(*) AS total_transactions, sum(line_amount)::DECIMAL(31,2) AS total_sales_amount
    FROM priced_sales
    WHERE (length(product_name) > 255 OR length(category) > 100) IS NOT TRUE
    GROUP BY ALL
), framed AS (
    SELECT *, (sum(total_sales_amount) OVER w * 100)::HUGEINT AS cents, count(total_sales_amount) OVER w AS months
    FROM totals
    WINDOW w AS (ORDER BY month_of_transaction NULLS LAST ROWS 2 PRECEDING)
)
SELECT * EXCLUDE (cents, months),
       ((sign(cents) * ((2 * abs(cents) * 10000000000 + months) // (2 * months)))::DECIMAL(34,0)
           * 0.000000000001)::DECIMAL(34,12) AS three_month_moving_avg
FROM framed
