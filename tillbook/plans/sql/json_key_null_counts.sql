-- uses: clean_claim_values, application_rows
SELECT claim_key, count(*) FILTER (value_type <> 'null') AS filled_count,
       count(*) FILTER (value_type = 'null') AS empty_count,
       ((SELECT sum(claim_count) FROM application_rows) - count(*))::BIGINT AS absent_count
FROM clean_claim_values
GROUP BY claim_key
