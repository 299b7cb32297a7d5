-- uses: fulfilment
WITH events AS (
    SELECT purchase_date AS report_date, 1 AS change FROM fulfilment WHERE purchase_date IS NOT NULL
    UNION ALL
    SELECT greatest(purchase_date, shipping_date), -1
    FROM fulfilment WHERE purchase_date IS NOT NULL AND shipping_date IS NOT NULL
)
SELECT report_date, count(*) FILTER (change = 1) AS opened, count(*) FILTER (change = -1) AS closed,
       (sum(sum(change)) OVER (ORDER BY report_date))::BIGINT AS backlog
FROM events
GROUP BY report_date
