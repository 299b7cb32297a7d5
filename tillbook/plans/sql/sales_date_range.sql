SELECT *, if(year(purchase_date) = 2023, strftime(purchase_date, '%Y-%m'), 'extra') AS partition_name
FROM sales_transactions
WHERE purchase_date BETWEEN DATE '2023-11-15' AND DATE '2024-01-15'
