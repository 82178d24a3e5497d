-- The stretches of each record's chords that lie in each zone.
-- replace scenes by record_scenes
SELECT scene, x, p.width, z.id AS zone_id, greatest(p.low, z.low) AS low, least(p.high, z.high) AS high
FROM scene_chords p JOIN scene_chords z USING (scene, x)
WHERE p.kind = 'parcel' AND z.kind = 'zone' AND p.low < z.high AND z.low < p.high
