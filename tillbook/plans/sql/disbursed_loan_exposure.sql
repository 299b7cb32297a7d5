-- uses: row_features
SELECT line_no, id, disb_bank_loan_wo_tbc FROM row_features WHERE file_name IS NULL
