-- uses: application_rows
SELECT date_trunc('hour', application_date) AS hour_start, count(*) AS total_rows,
       count(*) FILTER (contracts_status = 'blank') AS blank_histories,
       count(*) FILTER (contracts_status = 'bad') AS bad_histories,
       coalesce(sum(claim_count), 0)::BIGINT AS total_claims, coalesce(max(claim_count), 0) AS max_claims
FROM application_rows
GROUP BY ALL
