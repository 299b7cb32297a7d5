-- uses: monthly_sales
SELECT month_of_transaction, total_sales_amount AS total_sales, months::INT AS months_averaged,
       ((sign(cents) * ((2 * abs(cents) * 10000000000 + months) // (2 * months)))::DECIMAL(34,0)
           * 0.000000000001)::DECIMAL(34,12) AS three_month_moving_avg
FROM monthly_sales m, LATERAL (
    SELECT (sum(o.total_sales_amount) * 100)::HUGEINT AS cents, count(o.total_sales_amount) AS months
    FROM monthly_sales o
    WHERE date_diff('month', o.month_of_transaction, m.month_of_transaction) BETWEEN 0 AND 2
       OR (o.month_of_transaction IS NULL AND m.month_of_transaction IS NULL)
)
