-- uses: row_features
SELECT row_idx, file_name, id, application_date, claim_count, last_claim_date
FROM row_features WHERE file_name IS NOT NULL
