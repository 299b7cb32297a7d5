-- uses: application_rows
SELECT line_no, id, application_date, time_status AS parse_status FROM application_rows
