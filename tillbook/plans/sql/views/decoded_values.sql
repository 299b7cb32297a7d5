-- uses: decoded_rows
-- The last value under each key of each object in a cell, before the cell as a whole is judged.
WITH elements AS (
    SELECT row_key, (generate_subscripts(elements, 1) - 1)::INT AS claim_pos, unnest(elements) AS element
    FROM decoded_rows
), entries AS (
    SELECT row_key, claim_pos, e.key AS claim_key, e.type AS json_type, e.value ->> '$' AS text
    FROM elements, json_each(element) e
    WHERE json_type(element) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY row_key, claim_pos, e.key ORDER BY e.id DESC) = 1
)
SELECT row_key, claim_pos, claim_key, text,
       CASE WHEN json_type = 'VARCHAR' THEN
                CASE WHEN regexp_full_match(text, '[\t-\r\x{85}\pZ]*') THEN 'null'
                     WHEN regexp_full_match(text, '\d\d\.\d\d\.\d{4}') AND text[:2] <= '31'
                          AND text[4:5] BETWEEN '01' AND '12' THEN 'date'
                     ELSE 'string' END
            WHEN json_type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(json_type)
            WHEN regexp_full_match(text, '-?\d+') THEN 'integer'
            ELSE 'float' END AS value_type,
       if(value_type = 'date' AND text[7:] > '0000', try_strptime(text, '%d.%m.%Y')::DATE, NULL) AS date_value
FROM entries
