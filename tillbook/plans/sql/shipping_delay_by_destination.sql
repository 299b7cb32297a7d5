-- uses: fulfilment
SELECT country, city, count(*) AS shipments, avg(delay) AS mean_delay, median(delay)::DOUBLE AS median_delay,
       max(delay)::INT AS max_delay,
       count(*) FILTER (delay > 10) AS late_shipments, count(*) FILTER (delay < 0) AS early_shipments
FROM (
    SELECT country, city, d.shipping_date - f.purchase_date AS delay
    FROM shipping_details d JOIN fulfilment f USING (transaction_id)
)
WHERE delay IS NOT NULL
GROUP BY ALL
