-- Each id that was sold, with its earliest dates and its number of shipments.
SELECT transaction_id, purchase_date, min(shipping_date) AS shipping_date, count(d.transaction_id) AS shipment_rows
FROM (SELECT transaction_id, min(purchase_date) AS purchase_date FROM sales_transactions GROUP BY ALL)
LEFT JOIN shipping_details d USING (transaction_id)
GROUP BY ALL
