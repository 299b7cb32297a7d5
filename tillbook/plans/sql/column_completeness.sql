-- uses: application_rows
SELECT 'id' AS column_name, count(*) AS total_rows, count(id) AS filled_rows, count(DISTINCT id) AS distinct_values
FROM application_rows
UNION ALL
SELECT 'application_date', count(*), count(application_date), count(DISTINCT application_date) FROM application_rows
UNION ALL
SELECT 'contracts', count(*), count(claim_count), NULL FROM application_rows
