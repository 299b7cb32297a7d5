-- uses: priced_sales, valid_product_updates
WITH in_force AS (
    SELECT d.product_id, d.purchase_date, u.update_id, u.price
    FROM (SELECT DISTINCT product_id, purchase_date FROM priced_sales) d
    JOIN valid_product_updates u ON u.product_id = d.product_id AND u.changed_at <= d.purchase_date::TIMESTAMP
    QUALIFY row_number() OVER (
        PARTITION BY d.product_id, d.purchase_date ORDER BY u.changed_at DESC, u.update_id DESC) = 1
)
SELECT month_of_transaction, count(*) AS total_transactions,
       sum(if(f.update_id IS NULL, s.price, f.price)::DECIMAL(21,2) * quantity_purchased)::DECIMAL(31,2)
           AS historic_amount,
       sum(line_amount)::DECIMAL(31,2) AS catalogue_amount
FROM priced_sales s LEFT JOIN in_force f USING (product_id, purchase_date)
GROUP BY ALL
