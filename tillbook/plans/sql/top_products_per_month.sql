-- uses: priced_sales
WITH totals AS (
    SELECT month_of_transaction, product_id, product_name, sum(line_amount)::DECIMAL(31,2) AS total_sales
    FROM priced_sales WHERE purchase_date IS NOT NULL AND line_amount IS NOT NULL GROUP BY ALL
)
SELECT month_of_transaction,
       (row_number() OVER (w ORDER BY total_sales DESC, product_id))::INT AS sales_rank,
       product_id, product_name, total_sales,
       total_sales::DOUBLE / nullif(sum(total_sales) OVER w, 0)::DOUBLE AS month_share
FROM totals
WINDOW w AS (PARTITION BY month_of_transaction)
QUALIFY sales_rank <= 10
