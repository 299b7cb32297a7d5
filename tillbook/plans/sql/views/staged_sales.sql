-- Each staged message once, converted to the types of the fact table.
SELECT DISTINCT staging_id, customer_id, product_id, purchased_at::DATE AS purchase_date,
       try_cast(round_even(quantity, 0) AS INT) AS quantity_purchased,
       if(year(purchased_at) BETWEEN 2020 AND 2023, strftime(purchased_at, '%Y-%m'), 'extra') AS partition_name,
       quantity IS NULL OR (quantity >= -2147483648.5 AND quantity < 2147483647.5) AS fits
FROM sales_staging
