SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (customer_id, product_id, purchase_date, quantity_purchased)) AS distinct_rows,
       if(distinct_rows = 1, 'copy', 'conflict') AS repeat_kind,
       min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM sales_transactions
GROUP BY transaction_id
HAVING count(*) > 1
