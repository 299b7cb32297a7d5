-- uses: priced_sales
SELECT *, if(total_sales IS NULL, NULL, rank() OVER (ORDER BY total_sales DESC NULLS LAST)) AS spend_rank
FROM (
    SELECT c.customer_id, c.country, count(s.transaction_id) AS total_transactions,
           count(DISTINCT product_id) AS distinct_products, sum(line_amount)::DECIMAL(31,2) AS total_sales,
           min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
    FROM customers c LEFT JOIN priced_sales s USING (customer_id)
    GROUP BY ALL
)
