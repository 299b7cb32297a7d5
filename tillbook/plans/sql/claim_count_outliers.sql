-- uses: application_rows, describe_claim_counts
SELECT line_no, id, claim_count, (SELECT q75 + 3 * (q75 - q25) FROM describe_claim_counts) AS upper_fence
FROM application_rows
WHERE claim_count > (SELECT q75 + 3 * (q75 - q25) FROM describe_claim_counts)
