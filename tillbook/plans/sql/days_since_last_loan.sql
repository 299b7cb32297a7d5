-- uses: row_features
SELECT line_no, id, day_sinlastloan FROM row_features WHERE file_name IS NULL
