-- uses: row_features
SELECT line_no, id, days_since_contract AS day_sinlastloan FROM row_features WHERE file_name IS NULL
