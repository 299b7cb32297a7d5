-- uses: series_values
SELECT series, count(value) AS value_count, avg(value) AS mean_value,
       if(series LIKE '%date', NULL, stddev_samp(value)) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max_value
FROM unnest(['number_of_contracts', 'summa', 'loan_summa', 'claim_date', 'contract_date']) described(series)
LEFT JOIN series_values USING (series)
GROUP BY series
