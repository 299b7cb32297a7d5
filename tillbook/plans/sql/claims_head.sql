-- uses: flatten_claims
SELECT * FROM flatten_claims ORDER BY line_no, claim_pos LIMIT 10
