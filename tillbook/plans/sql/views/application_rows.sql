-- uses: parsed_rows
-- The parsed rows of the applications table.
SELECT * FROM parsed_rows WHERE file_name IS NULL
