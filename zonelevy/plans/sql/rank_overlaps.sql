WITH RECURSIVE turns AS (
    SELECT layer, pid, code, area, 0 AS area_rank, area / sum(area) OVER (PARTITION BY layer, pid) AS share,
           false AS won
    FROM overlay_all_layers
    UNION ALL
    SELECT layer, pid, code, area, area_rank + 1, share,
           row_number() OVER (PARTITION BY layer, pid ORDER BY largest - area > 0.01, code NULLS LAST) = 1
    FROM (SELECT *, max(area) OVER (PARTITION BY layer, pid) AS largest FROM turns WHERE NOT won)
)
SELECT * EXCLUDE (won) FROM turns WHERE won
