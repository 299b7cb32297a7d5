-- uses: application_rows, parsed_claims
SELECT line_no, claim_pos, id, claim_id, claim_date, contract_date, bank, summa, loan_summa
FROM application_rows JOIN parsed_claims USING (row_key)
