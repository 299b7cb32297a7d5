-- uses: valid_customer_updates
WITH states AS (
    SELECT customer_id, customer_name, email_address, country, changed_at AS valid_from
    FROM valid_customer_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id, changed_at)
    UNION ALL
    SELECT *, NULL FROM customers
), versions AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1
         OR customer_name IS DISTINCT FROM lag(customer_name) OVER w
         OR email_address IS DISTINCT FROM lag(email_address) OVER w
         OR country IS DISTINCT FROM lag(country) OVER w
)
SELECT * EXCLUDE (valid_from), (row_number() OVER v)::INT AS version_no, valid_from, lead(valid_from) OVER v AS valid_to
FROM versions
WINDOW v AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
