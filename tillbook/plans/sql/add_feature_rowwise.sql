-- uses: application_rows, parsed_claims
SELECT line_no, id, CASE WHEN count(claim_pos) = 0 THEN -3 WHEN count(claim_date) = 0 THEN -1
                         ELSE application_date::DATE - min(claim_date) END::INT AS history_days
FROM application_rows LEFT JOIN parsed_claims USING (row_key)
GROUP BY line_no, id, application_date
