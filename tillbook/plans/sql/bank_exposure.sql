-- uses: claim_register
SELECT bank, year(contract_date)::INT AS contract_year, count(*) AS loans,
       count(*) FILTER (loan_summa > 0) AS open_loans, sum(loan_summa) AS exposure, sum(summa) AS granted,
       coalesce(bank NOT IN ('LIZ', 'LOM', 'MKO', 'SUG'), false) AS counts_in_feature
FROM claim_register
WHERE contract_date IS NOT NULL AND loan_summa IS NOT NULL
GROUP BY bank, contract_year
