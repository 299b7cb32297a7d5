-- uses: csv_lines, parsed_rows
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (outcome = 'skipped') AS skipped_lines,
       count(*) FILTER (outcome = 'rejected') AS rejected_lines,
       count(*) FILTER (outcome = 'loaded') AS loaded_rows,
       count(*) FILTER (time_status = 'bad') AS bad_times,
       count(*) FILTER (contracts_status = 'bad') AS bad_histories,
       coalesce(sum(claim_count), 0)::BIGINT AS total_claims
FROM csv_lines LEFT JOIN parsed_rows USING (file_name, line_no)
GROUP BY ALL
