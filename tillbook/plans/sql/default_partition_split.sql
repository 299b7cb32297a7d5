-- uses: placed_facts
SELECT table_name, partition_name,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after
FROM (
    SELECT table_name, partition_name, false AS is_after FROM placed_facts
    UNION ALL
    SELECT table_name, if(year(day) = 2024, strftime(day, '%Y-%m'), partition_name), true FROM placed_facts
)
GROUP BY ALL
