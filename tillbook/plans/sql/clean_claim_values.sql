-- uses: application_rows, decoded_values
SELECT line_no, claim_pos, claim_key, value_type,
       if(value_type IN ('string', 'boolean'), text, NULL) AS text_value,
       date_value,
       if(value_type IN ('integer', 'float'), try_cast(text AS DOUBLE), NULL) AS number_value
FROM application_rows JOIN decoded_values USING (row_key)
WHERE claim_count > 0
