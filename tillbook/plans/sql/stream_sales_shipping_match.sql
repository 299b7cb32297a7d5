SELECT transaction_id, customer_id, purchase_date, shipping_date, (shipping_date - purchase_date)::INT AS delay_days,
       city, country
FROM sales_transactions JOIN shipping_details USING (transaction_id)
WHERE shipping_date BETWEEN purchase_date AND purchase_date + 10
