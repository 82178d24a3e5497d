-- Each record's ground in each zone, and outside all zones of each layer, the retired layer included.
WITH chords AS (
    SELECT *, max(high) OVER (
        PARTITION BY scene, x ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM covered_chords
),
pieces AS (
    SELECT layer, object_id, zone_id, pid, code, sum(width * (high - low)) AS area,
           sum(width * greatest(high - greatest(low, reached), 0)) AS newly_covered
    FROM chords JOIN nearby_zones USING (scene, zone_id) GROUP BY ALL
),
records AS (
    SELECT unnest((SELECT list(layer) || ['regtrans'] FROM active_layers)) AS layer, object_id, pid, area
    FROM measured_parcels WHERE is_valid
)
SELECT * FROM (
    SELECT * EXCLUDE (newly_covered) FROM pieces
    UNION ALL
    SELECT layer, object_id, NULL, r.pid, NULL, r.area - coalesce(sum(newly_covered), 0)
    FROM records r LEFT JOIN pieces USING (layer, object_id) GROUP BY layer, object_id, r.pid, r.area
)
WHERE area >= 0.01
