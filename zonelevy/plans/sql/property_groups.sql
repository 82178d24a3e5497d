-- The lowest pid spreads over a graph of parcels and accounts until nothing changes.
WITH RECURSIVE ties AS (
    SELECT 'p' || pid AS a, if(trim(aan, ' ') <> '', 'a' || trim(aan, ' '), 'p' || pid) AS b FROM accounts
    UNION
    SELECT 'p' || pid, 'p' || related_pid FROM relations
    WHERE rel_name IN ('CONDO COMMON PARCEL', 'CONDO UNIT PARCEL', 'INFANT PARCEL')
),
links AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
spread(node, lowest) USING KEY (node) AS (
    SELECT DISTINCT a, a[2:] FROM links WHERE a[1] = 'p'
    UNION ALL
    SELECT b, min(s.lowest) FROM spread s JOIN links ON a = s.node LEFT JOIN recurring.spread known ON known.node = b
    WHERE coalesce(s.lowest < known.lowest, true) GROUP BY b
)
SELECT node[2:] AS pid, lowest AS group_pid, count(*) OVER (PARTITION BY lowest) AS n_pids
FROM spread WHERE node[1] = 'p'
