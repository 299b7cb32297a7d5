-- uses: application_rows, flatten_claims
-- The non-null values of every series that is described or binned.
FROM (
    SELECT (application_date::DATE - DATE '1970-01-01')::DOUBLE AS date, hour(application_date) AS hour,
           minute(application_date) AS minute, second(application_date) AS second,
           nullif(claim_count, 0) AS number_of_contracts
    FROM application_rows
) UNPIVOT (value FOR series IN (date, hour, minute, second, number_of_contracts))
UNION ALL
FROM (
    SELECT summa, loan_summa, year(claim_date) AS claim_year, year(contract_date) AS contract_year,
           claim_date - DATE '1970-01-01' AS claim_date, contract_date - DATE '1970-01-01' AS contract_date
    FROM flatten_claims
) UNPIVOT (value FOR series IN (summa, loan_summa, claim_year, contract_year, claim_date, contract_date))
