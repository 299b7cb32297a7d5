-- uses: priced_sales
WITH totals AS (
    SELECT category, month_of_transaction, sum(line_amount)::DECIMAL(31,2) AS total_sales
    FROM priced_sales WHERE purchase_date IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT m.*, o.total_sales AS earlier, date_diff('month', o.month_of_transaction, m.month_of_transaction) AS ago
    FROM totals m JOIN totals o ON m.category IS NOT DISTINCT FROM o.category
), framed AS (
    SELECT category, month_of_transaction, total_sales,
           (sum(earlier) FILTER (ago BETWEEN 0 AND 2) * 100)::HUGEINT AS cents,
           count(earlier) FILTER (ago BETWEEN 0 AND 2) AS months,
           max(earlier) FILTER (ago = 12) AS year_before
    FROM pairs GROUP BY ALL
)
SELECT category, month_of_transaction, total_sales,
       ((sign(cents) * ((2 * abs(cents) * 10000000000 + months) // (2 * months)))::DECIMAL(34,0)
           * 0.000000000001)::DECIMAL(34,12) AS three_month_moving_avg,
       total_sales::DOUBLE / nullif(year_before, 0)::DOUBLE AS year_over_year
FROM framed
