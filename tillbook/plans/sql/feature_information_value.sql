-- uses: scoring_values
WITH labelled AS (
    SELECT * FROM scoring_values JOIN loan_outcomes USING (id) WHERE defaulted IN (0, 1)
), deciles AS (
    SELECT feature_name, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature_name, list(value ORDER BY value) AS sorted FROM labelled WHERE value >= 0 GROUP BY ALL)
), banded AS (
    SELECT feature_name,
           CASE WHEN value = -3 THEN -3 WHEN value < 0 THEN -1
                ELSE coalesce(len([c FOR c IN cuts IF c < value]), 0) END::INT AS band,
           count(*) FILTER (defaulted = 0) AS repaid_rows, count(*) FILTER (defaulted = 1) AS defaulted_rows
    FROM labelled LEFT JOIN deciles USING (feature_name)
    GROUP BY ALL
), shares AS (
    SELECT *, (repaid_rows + 0.5) / (sum(repaid_rows) OVER w + 0.5) AS g,
           (defaulted_rows + 0.5) / (sum(defaulted_rows) OVER w + 0.5) AS b
    FROM banded
    WINDOW w AS (PARTITION BY feature_name)
)
SELECT * EXCLUDE (g, b), ln(g / b) AS woe,
       sum((g - b) * ln(g / b)) OVER (PARTITION BY feature_name) AS information_value
FROM shares
