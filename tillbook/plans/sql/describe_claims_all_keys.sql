-- uses: clean_claim_values
WITH measured AS (
    SELECT claim_key, 'date' AS value_kind, (date_value - DATE '1970-01-01')::DOUBLE AS value FROM clean_claim_values
    UNION ALL
    SELECT claim_key, 'number',
           if(regexp_full_match(text_value, '-?\d+(\.\d+)?'), try_cast(text_value AS DOUBLE), number_value)
    FROM clean_claim_values
    QUALIFY bool_or(value_type IN ('integer', 'float')) OVER (PARTITION BY claim_key)
)
SELECT claim_key, value_kind, count(*) AS value_count, avg(value) AS mean_value,
       if(value_kind = 'number', stddev_samp(value), NULL) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max_value
FROM measured
WHERE isfinite(value)
GROUP BY claim_key, value_kind
