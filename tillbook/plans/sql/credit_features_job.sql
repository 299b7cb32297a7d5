-- uses: row_features
SELECT row_idx, id, application_date, claim_count, tot_claim_cnt_l180, disb_bank_loan_wo_tbc, day_sinlastloan
FROM row_features WHERE file_name IS NOT NULL
