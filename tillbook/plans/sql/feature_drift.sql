-- uses: scoring_values
WITH marked AS (
    SELECT *, application_month = min(application_month) OVER () AS in_baseline FROM scoring_values
), deciles AS (
    SELECT feature_name, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature_name, list(value ORDER BY value) AS sorted
          FROM marked WHERE in_baseline AND value >= 0 GROUP BY ALL)
), banded AS (
    SELECT feature_name, application_month, in_baseline,
           CASE WHEN value = -3 THEN -3 WHEN value < 0 THEN -1
                ELSE coalesce(len([c FOR c IN cuts IF c < value]), 0) END AS band, count(*) AS n
    FROM marked LEFT JOIN deciles USING (feature_name)
    GROUP BY ALL
), shares AS (
    SELECT m.feature_name, m.application_month, row_count, band,
           greatest(sum(n) FILTER (b.application_month = m.application_month) / row_count, 0.0001) AS p,
           greatest(sum(n) FILTER (in_baseline) / sum(sum(n) FILTER (in_baseline)) OVER (
               PARTITION BY m.feature_name, m.application_month), 0.0001) AS q
    FROM (SELECT feature_name, application_month, count(*) AS row_count FROM marked GROUP BY ALL) m
    JOIN banded b ON m.feature_name = b.feature_name
    GROUP BY m.feature_name, m.application_month, row_count, band
)
SELECT feature_name, application_month, row_count, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY ALL
