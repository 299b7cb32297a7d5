-- Sales of known products with their amount and month.
SELECT s.*, p.product_name, p.category, p.price,
       (p.price::DECIMAL(21,2) * s.quantity_purchased)::DECIMAL(21,2) AS line_amount,
       date_trunc('month', s.purchase_date)::DATE AS month_of_transaction
FROM sales_transactions s JOIN products p USING (product_id)
