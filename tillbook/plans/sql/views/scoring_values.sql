-- uses: point_in_time_features, application_rows
-- The point-in-time features of dated rows, one row per feature, to two decimals.
SELECT id, date_trunc('month', application_date)::DATE AS application_month, feature_name,
       round(exact::TEXT::DECIMAL(38,18), 2)::DOUBLE AS value
FROM (FROM point_in_time_features JOIN application_rows USING (line_no, id))
UNPIVOT (exact FOR feature_name IN (tot_claim_cnt_l180, disb_bank_loan_wo_tbc, day_sinlastloan))
