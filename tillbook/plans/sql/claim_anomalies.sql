-- uses: application_rows, parsed_claims
SELECT line_no, claim_pos, anomaly, claim_id
FROM (
    SELECT line_no, claim_pos, claim_id,
           claim_id IS NULL AS no_id,
           count(claim_id) OVER (PARTITION BY line_no, claim_id ORDER BY claim_pos) > 1 AS repeated_id,
           claim_date IS NULL AS no_date,
           claim_date > application_date::DATE AS after_application,
           contract_date < claim_date AS signed_before_claim,
           least(summa, loan_summa) < 0 AS negative_amount,
           loan_summa > summa AS balance_above_amount
    FROM application_rows JOIN parsed_claims USING (row_key)
) UNPIVOT (applies FOR anomaly IN (
    no_id, repeated_id, no_date, after_application, signed_before_claim, negative_amount, balance_above_amount))
WHERE applies
