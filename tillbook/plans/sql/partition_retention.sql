-- uses: placed_facts
SELECT table_name, partition_name, count(*) AS rows_before,
       count(*) FILTER (partition_name = 'extra' OR day >= DATE '2021-01-01') AS rows_after
FROM placed_facts
GROUP BY ALL
