-- The area that the two shapes of each scene share.
SELECT scene, sum(a.width * greatest(least(a.high, b.high) - greatest(a.low, b.low), 0)) AS area
FROM scene_chords a JOIN scene_chords b USING (scene, x)
WHERE (a.kind, a.id) < (b.kind, b.id)
GROUP BY scene
