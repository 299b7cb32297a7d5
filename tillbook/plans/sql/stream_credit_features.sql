-- uses: row_features
SELECT file_name, id, application_date, tot_claim_cnt_l180, disb_bank_loan_wo_tbc,
       days_since_contract AS day_sinlastloan
FROM row_features WHERE file_name IS NOT NULL
