-- The rows of both facts, each with its partition and whether it fits the declared column types.
SELECT *, if(year(day) BETWEEN 2020 AND 2023, strftime(day, '%Y-%m'), 'extra') AS partition_name
FROM (
    SELECT 'sales_transactions' AS table_name, transaction_id AS id, purchase_date AS day, false AS too_long
    FROM sales_transactions
    UNION ALL
    SELECT 'shipping_details', transaction_id, shipping_date,
           length(shipping_address) > 255 OR length(city) > 100 OR length(country) > 100
    FROM shipping_details
)
