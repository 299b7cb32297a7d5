-- uses: application_rows, parsed_claims
SELECT claim_id, claim_date, contract_date, bank, summa, loan_summa, line_no,
       count(*) OVER w AS report_count, count(DISTINCT id) OVER w AS application_count
FROM application_rows JOIN parsed_claims USING (row_key)
WHERE claim_id IS NOT NULL
WINDOW w AS (PARTITION BY claim_id)
QUALIFY row_number() OVER (w ORDER BY application_date DESC NULLS LAST, line_no DESC, claim_pos DESC) = 1
