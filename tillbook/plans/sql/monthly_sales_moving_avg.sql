-- uses: monthly_sales
-- DuckDB divides decimals as doubles, so the mean is taken on whole numbers.
SELECT month_of_transaction, total_sales_amount AS total_sales,
       ((sign(cents) * ((2 * abs(cents) * 10000000000 + months) // (2 * months)))::DECIMAL(34,0)
           * 0.000000000001)::DECIMAL(34,12) AS three_month_moving_avg
FROM (
    SELECT *, (sum(total_sales_amount) OVER w * 100)::HUGEINT AS cents, count(total_sales_amount) OVER w AS months
    FROM monthly_sales
    WINDOW w AS (ORDER BY month_of_transaction NULLS LAST ROWS 2 PRECEDING)
)
