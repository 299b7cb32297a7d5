-- uses: application_rows, parsed_claims
WITH measured AS (
    SELECT line_no, id, day, count(claim_pos) AS known,
           count(DISTINCT coalesce(claim_id, '')) FILTER (day - claim_date BETWEEN 0 AND 179) AS recent,
           sum(loan_summa ORDER BY claim_pos)
               FILTER (contract_date <= day AND bank NOT IN ('LIZ', 'LOM', 'MKO', 'SUG')) AS owed,
           min(day - contract_date) FILTER (contract_date <= day AND summa IS NOT NULL) AS days_since
    FROM (SELECT *, application_date::DATE AS day FROM application_rows) a
    LEFT JOIN parsed_claims c ON a.row_key = c.row_key AND coalesce(claim_date <= day, true)
    GROUP BY line_no, id, day
)
SELECT line_no, id,
       CASE WHEN day IS NULL THEN NULL WHEN recent = 0 THEN -3 ELSE recent END::INT AS tot_claim_cnt_l180,
       CASE WHEN day IS NULL THEN NULL WHEN known = 0 THEN -3 ELSE coalesce(owed, -1) END AS disb_bank_loan_wo_tbc,
       CASE WHEN day IS NULL THEN NULL WHEN known = 0 THEN -3 ELSE coalesce(days_since, -1) END::INT AS day_sinlastloan
FROM measured
