-- uses: row_features
SELECT id, line_no, application_date, tot_claim_cnt_l180, disb_bank_loan_wo_tbc, days_since_contract AS day_sinlastloan
FROM row_features
WHERE file_name IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY application_date DESC NULLS LAST, line_no DESC) = 1
