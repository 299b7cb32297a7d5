-- uses: placed_facts
-- Each id with every pair of partitions that hold its sales and its shipments. Which bucket it has is up to Spark.
WITH placed AS (SELECT table_name, id, partition_name, count(*) AS n, min(day) AS day FROM placed_facts GROUP BY ALL)
SELECT id AS transaction_id, sold.partition_name AS sale_partition, sent.partition_name AS shipment_partition,
       coalesce(sold.n, 0) AS sale_rows, coalesce(sent.n, 0) AS shipment_rows, (sent.day - sold.day)::INT AS delay_days
FROM (FROM placed WHERE table_name = 'sales_transactions') sold
FULL JOIN (FROM placed WHERE table_name = 'shipping_details') sent USING (id)
