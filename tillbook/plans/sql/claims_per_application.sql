-- uses: application_rows
SELECT line_no, id, nullif(claim_count, 0) AS number_of_contracts FROM application_rows
