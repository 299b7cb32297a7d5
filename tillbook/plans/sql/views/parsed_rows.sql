-- uses: decoded_rows, decoded_values
-- Each row with the status of both its cells.
SELECT * EXCLUDE (form, elements, has_impossible_date),
       CASE WHEN application_date IS NOT NULL THEN 'ok'
            WHEN regexp_full_match(coalesce(raw_time, ''), '[\t-\r\x{85}\pZ]*') THEN 'blank'
            ELSE 'bad' END AS time_status,
       CASE WHEN regexp_full_match(coalesce(raw_contracts, ''), '[\t-\r\x{85}\pZ]*') THEN 'blank'
            WHEN elements IS NULL OR has_impossible_date THEN 'bad'
            WHEN len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) > 0 THEN 'bad'
            ELSE form END AS contracts_status,
       if(contracts_status IN ('array', 'object'), len(elements), NULL)::INT AS claim_count
FROM decoded_rows LEFT JOIN (
    SELECT row_key, bool_or(value_type = 'date' AND date_value IS NULL) AS has_impossible_date
    FROM decoded_values GROUP BY ALL
) USING (row_key)
