-- uses: priced_sales
SELECT grouping(sales_year, country, category)::INT AS grouping_level, sales_year, country, category,
       count(*) AS total_transactions, sum(line_amount)::DECIMAL(31,2) AS total_sales_amount,
       count(DISTINCT customer_id) AS buyers
FROM (SELECT *, year(purchase_date)::INT AS sales_year FROM priced_sales LEFT JOIN customers USING (customer_id))
GROUP BY CUBE (sales_year, country, category)
HAVING count(*) > 0
