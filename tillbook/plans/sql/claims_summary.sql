-- uses: flatten_claims
SELECT count(*) AS total_claims, max(claim_date) AS last_claim_date FROM flatten_claims
