WITH members AS (
    SELECT customer_id, date_trunc('month', min(purchase_date))::DATE AS cohort_month
    FROM sales_transactions WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM sales_transactions JOIN members USING (customer_id) JOIN sizes USING (cohort_month)
WHERE purchase_date IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
