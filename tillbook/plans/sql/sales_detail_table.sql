WITH first_shipments AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS shipment_rows
    FROM shipping_details
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY shipping_date NULLS LAST, city NULLS LAST, country NULLS LAST) = 1
)
SELECT s.*, c.customer_name, c.country AS customer_country, p.product_name, p.category,
       (p.price::DECIMAL(21,2) * s.quantity_purchased)::DECIMAL(21,2) AS line_amount,
       coalesce(f.shipment_rows, 0) AS shipment_rows,
       f.shipping_date, f.city AS shipping_city, f.country AS shipping_country
FROM sales_transactions s
LEFT JOIN customers c USING (customer_id)
LEFT JOIN products p USING (product_id)
LEFT JOIN first_shipments f USING (transaction_id)
