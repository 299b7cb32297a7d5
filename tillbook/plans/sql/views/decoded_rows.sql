-- uses: csv_lines
-- The applications table, which has no file_name, and the loaded CSV records, with their times and JSON decoded.
-- DuckDB's JSON parser lets NaN, Infinity and trailing commas pass, so the text outside strings is checked too.
WITH raw AS (
    SELECT NULL::TEXT AS file_name, line_no, id, application_date AS raw_time, contracts AS raw_contracts
    FROM applications
    UNION ALL
    SELECT file_name, line_no, id, application_date, contracts FROM csv_lines WHERE outcome = 'loaded'
), checked AS (
    SELECT *,
           regexp_full_match(raw_time, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?'
                                       || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?') AND raw_time >= '0001' AS is_iso,
           raw_time[:10] || regexp_replace(raw_time[11:], '[Z+-].*', '') AS wall_clock,
           CASE WHEN json_valid(raw_contracts) AND NOT regexp_matches(
               regexp_replace(raw_contracts, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
           THEN raw_contracts END::JSON AS document
    FROM raw
)
SELECT concat(file_name, ':', line_no) AS row_key, file_name, line_no, id, raw_time, raw_contracts,
       if(is_iso, try_cast(wall_clock[:26] AS TIMESTAMP), NULL) AS application_date,
       lower(json_type(document)) AS form,
       CASE form WHEN 'object' THEN [document] WHEN 'array' THEN json_extract(document, '$[*]') END AS elements
FROM checked
