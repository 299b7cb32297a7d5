-- uses: application_rows
-- Times are counted from year 1, so that whole-number division always goes down.
WITH sorted AS (
    SELECT count(*) AS n, sum(t) AS summed, list(t ORDER BY t) AS ts, epoch_us(TIMESTAMP '0001-01-01') AS origin
    FROM (SELECT epoch_us(application_date) - epoch_us(TIMESTAMP '0001-01-01') AS t FROM application_rows)
    WHERE t IS NOT NULL
), quartiles AS (
    SELECT *, [make_timestamp(origin + (ts[1 + (n - 1) * k // 4] * (4 - (n - 1) * k % 4)
                                        + ts[least(n, 2 + (n - 1) * k // 4)] * ((n - 1) * k % 4)) // 4)
               FOR k IN [0, 1, 2, 3, 4]] AS q
    FROM sorted
)
SELECT n AS value_count, make_timestamp(origin + (summed // n)::BIGINT) AS mean_value,
       q[1] AS min_value, q[2] AS q25, q[3] AS q50, q[4] AS q75, q[5] AS max_value
FROM quartiles
