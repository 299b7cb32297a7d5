-- The delivered CSV lines with their outcome and unquoted fields.
WITH matched AS (
    SELECT *, regexp_extract(
        line_text, '^("(?:[^"]|"")*"|[^",]*)(?:,("(?:[^"]|"")*"|[^",]*)(?:,("(?:[^"]|"")*"|[^",]*))?)?$',
        ['a', 'b', 'c']) AS f
    FROM application_lines
), unquoted AS (
    SELECT *, [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN [f.a, f.b, f.c]] AS fields FROM matched
)
SELECT file_name, line_no,
       if(regexp_full_match(fields[1], '-?[0-9]+(\.0+)?'),
          try_cast(split_part(fields[1], '.', 1) AS BIGINT), NULL) AS id,
       fields[2] AS application_date, fields[3] AS contracts,
       CASE WHEN regexp_full_match(line_text, '[\t-\r\x{85}\pZ]*|id,application_date,contracts') THEN 'skipped'
            WHEN id IS NULL THEN 'rejected' ELSE 'loaded' END AS outcome
FROM unquoted
