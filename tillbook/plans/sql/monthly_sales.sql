-- uses: priced_sales
SELECT month_of_transaction, count(*) AS total_transactions, sum(line_amount)::DECIMAL(31,2) AS total_sales_amount
FROM priced_sales
GROUP BY ALL
ORDER BY month_of_transaction NULLS LAST
