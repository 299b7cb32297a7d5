-- uses: parsed_rows, parsed_claims
-- The export and current features of every row as of 2024-07-01, grouped from the flat claims.
WITH measured AS (
    SELECT row_key,
           count(DISTINCT coalesce(claim_id, '')) FILTER (claim_date > DATE '2024-07-01' - 180) AS recent,
           sum(loan_summa ORDER BY claim_pos)
               FILTER (contract_date IS NOT NULL AND bank NOT IN ('LIZ', 'LOM', 'MKO', 'SUG')) AS owed,
           max(claim_date) FILTER (summa IS NOT NULL) AS last_claimed,
           max(contract_date) FILTER (summa IS NOT NULL) AS last_signed,
           max(claim_date) AS last_claim_date
    FROM parsed_claims
    GROUP BY ALL
)
SELECT file_name, line_no, row_number() OVER file_order - 1 AS row_idx, id, application_date,
       claim_count, last_claim_date,
       if(recent > 0, recent, -3)::INT AS tot_claim_cnt_l180,
       if(claim_count > 0, coalesce(owed, -1), -3) AS disb_bank_loan_wo_tbc,
       if(claim_count > 0,
          if(last_claimed IS NULL, -1, (first_value(application_date) OVER file_order)::DATE - last_claimed),
          -3)::INT AS day_sinlastloan,
       if(claim_count > 0, if(last_signed IS NULL, -1, application_date::DATE - last_signed), -3)::INT
           AS days_since_contract
FROM parsed_rows LEFT JOIN measured USING (row_key)
WINDOW file_order AS (PARTITION BY file_name IS NULL ORDER BY file_name, line_no)
