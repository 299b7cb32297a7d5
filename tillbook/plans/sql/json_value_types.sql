-- uses: clean_claim_values
SELECT value_type, count(*) AS occurrences, count(DISTINCT claim_key) AS key_count,
       value_type IN ('array', 'object') AS is_nested
FROM clean_claim_values
GROUP BY value_type
