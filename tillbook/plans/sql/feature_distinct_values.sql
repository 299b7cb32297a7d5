-- uses: row_features
SELECT feature_name, row_number() OVER (PARTITION BY feature_name ORDER BY min(line_no)) AS appearance_no,
       round(exact::TEXT::DECIMAL(38,18), 2)::DOUBLE AS feature_value, min(line_no) AS first_line_no,
       count(*) AS row_count
FROM (FROM row_features WHERE file_name IS NULL)
UNPIVOT INCLUDE NULLS (exact FOR feature_name IN (tot_claim_cnt_l180, disb_bank_loan_wo_tbc, day_sinlastloan))
GROUP BY feature_name, feature_value
