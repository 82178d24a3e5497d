-- The records and zones in force that share a point, with their shared area.
SELECT n.* EXCLUDE (scene), coalesce(shared, 0) AS shared, m.zone_id IS NOT NULL AS rings_meet
FROM nearby_zones n
LEFT JOIN (SELECT scene, zone_id, sum(width * (high - low)) AS shared FROM covered_chords GROUP BY ALL)
    USING (scene, zone_id)
LEFT JOIN meeting_rings m USING (object_id, zone_id)
WHERE rings_meet OR shared > 1e-7
