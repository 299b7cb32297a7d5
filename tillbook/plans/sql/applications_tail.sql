-- uses: row_features
SELECT line_no, id, application_date, tot_claim_cnt_l180, disb_bank_loan_wo_tbc, day_sinlastloan
FROM row_features
WHERE file_name IS NULL
QUALIFY row_number() OVER (ORDER BY line_no DESC) <= 10
ORDER BY line_no
