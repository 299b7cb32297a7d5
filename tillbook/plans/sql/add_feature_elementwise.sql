-- uses: flatten_claims
SELECT line_no, id, if(count(claim_pos) = 0, -3, count(*) FILTER (summa >= 10000))::INT AS large_claim_cnt
FROM applications LEFT JOIN flatten_claims USING (line_no, id)
GROUP BY line_no, id
