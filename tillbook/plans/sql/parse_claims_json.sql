-- uses: application_rows
SELECT line_no, id, contracts_status AS parse_status, claim_count FROM application_rows
