-- uses: application_rows, flatten_claims
SELECT count(*) AS total_rows, count(DISTINCT id) AS distinct_ids, count(application_date) AS dated_rows,
       min(application_date) AS first_application, max(application_date) AS last_application,
       count(claim_count) AS rows_with_list, (SELECT count(*) FROM flatten_claims) AS total_claims,
       avg(claim_count) FILTER (claim_count > 0) AS mean_claims,
       max(claim_count) FILTER (claim_count > 0) AS max_claims,
       (SELECT min(claim_date) FROM flatten_claims) AS first_claim_date,
       (SELECT max(claim_date) FROM flatten_claims) AS last_claim_date,
       (SELECT min(contract_date) FROM flatten_claims) AS first_contract_date,
       (SELECT max(contract_date) FROM flatten_claims) AS last_contract_date
FROM application_rows
