-- uses: flatten_claims
WITH RECURSIVE spokes AS (
    SELECT DISTINCT id, min(id) OVER (PARTITION BY claim_id) AS hub FROM flatten_claims WHERE claim_id IS NOT NULL
), links AS (
    SELECT id AS a, hub AS b FROM spokes UNION SELECT hub, id FROM spokes
), reached(id, origin) AS (
    SELECT id, id FROM applications WHERE id NOT IN (SELECT id FROM spokes WHERE hub < id)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE b > origin
)
SELECT id, min(origin) AS applicant_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id
