-- uses: row_features
SELECT line_no, id, tot_claim_cnt_l180 FROM row_features WHERE file_name IS NULL
