-- uses: staged_sales
SELECT date_trunc('month', purchase_date)::DATE AS month_of_transaction, count(*) AS total_transactions,
       sum(price::DECIMAL(21,2) * quantity_purchased)::DECIMAL(31,2) AS total_sales_amount,
       count(staging_id) AS added_transactions
FROM (FROM sales_transactions UNION ALL BY NAME FROM staged_sales WHERE fits) JOIN products USING (product_id)
GROUP BY ALL
