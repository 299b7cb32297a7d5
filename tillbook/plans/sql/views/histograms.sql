-- uses: series_values
-- Every histogram, by comparing each distinct value with the edges of each bin.
WITH spans AS (
    SELECT series, bins, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM series_values JOIN (
        VALUES ('date', 5), ('hour', 24), ('minute', 60), ('second', 60), ('number_of_contracts', 378),
               ('summa', 100), ('loan_summa', 100), ('contract_year', 100), ('claim_year', 100)
    ) wanted(series, bins) USING (series)
    GROUP BY series, bins
), edges AS (
    SELECT series, bins, i::INT AS bin_no, low + i * ((high - low) / bins) AS lo,
           if(i + 1 = bins, high, low + (i + 1) * ((high - low) / bins)) AS hi
    FROM spans, unnest(range(bins)) numbers(i)
)
SELECT e.series, bin_no, lo, hi, coalesce(sum(weight), 0)::BIGINT AS frequency
FROM edges e LEFT JOIN (SELECT series, value, count(*) AS weight FROM series_values GROUP BY ALL) v
  ON v.series = e.series AND value >= lo AND (value < hi OR bin_no + 1 = bins)
GROUP BY ALL
