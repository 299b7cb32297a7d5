-- uses: parsed_rows, decoded_values
-- The typed claims of all accepted cells.
WITH readings AS (
    SELECT *, if(value_type IN ('string', 'date', 'integer'), text, NULL) AS label,
           if(value_type IN ('integer', 'float') OR regexp_full_match(text, '-?\d+(\.\d+)?'),
              try_cast(text AS DOUBLE), NULL) AS amount
    FROM decoded_values
)
SELECT row_key, claim_pos,
       max(label) FILTER (claim_key = 'claim_id') AS claim_id,
       max(date_value) FILTER (claim_key = 'claim_date') AS claim_date,
       max(date_value) FILTER (claim_key = 'contract_date') AS contract_date,
       max(label) FILTER (claim_key = 'bank') AS bank,
       max(amount) FILTER (claim_key = 'summa') AS summa,
       max(amount) FILTER (claim_key = 'loan_summa') AS loan_summa
FROM (SELECT row_key, unnest(range(claim_count))::INT AS claim_pos FROM parsed_rows)
LEFT JOIN readings USING (row_key, claim_pos)
GROUP BY ALL
