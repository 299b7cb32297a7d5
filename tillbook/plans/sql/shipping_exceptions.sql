-- uses: fulfilment
SELECT *, CASE WHEN shipment_rows = 0 THEN 'unshipped'
               WHEN purchase_date IS NULL OR shipping_date IS NULL THEN 'undated'
               WHEN shipping_date < purchase_date THEN 'early'
               WHEN shipping_date > purchase_date + 10 THEN 'late'
               WHEN shipment_rows > 1 THEN 'multiple' END AS problem
FROM fulfilment
WHERE problem IS NOT NULL
