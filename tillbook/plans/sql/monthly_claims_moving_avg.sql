-- uses: claim_register
SELECT date_trunc('month', claim_date)::DATE AS claim_month, count(*) AS claims, count(contract_date) AS disbursed,
       count(contract_date) / count(*) AS disbursed_share,
       sum(count(*)) OVER (ORDER BY claim_month RANGE INTERVAL 2 MONTH PRECEDING) / 3 AS three_month_moving_avg
FROM claim_register
WHERE claim_date IS NOT NULL
GROUP BY claim_month
