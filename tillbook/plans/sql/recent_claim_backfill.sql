-- uses: flatten_claims
SELECT s.line_no, as_of, s.id,
       coalesce(nullif(count(DISTINCT coalesce(claim_id, '')) FILTER (claim_pos >= 0), 0), -3)::INT
           AS tot_claim_cnt_l180
FROM (
    SELECT line_no, id, unnest(generate_series(DATE '2023-08-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE AS as_of
    FROM applications
) s LEFT JOIN flatten_claims c ON s.line_no = c.line_no AND as_of - claim_date BETWEEN 0 AND 179
GROUP BY ALL
