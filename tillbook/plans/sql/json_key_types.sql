-- uses: clean_claim_values
SELECT claim_key, value_type, count(*) AS occurrences FROM clean_claim_values GROUP BY ALL
