-- Every code that a pid holds in an active layer.
SELECT * FROM dominant_zone
UNION ALL
SELECT 'priv_road', pid, code, area FROM private_road_overlay_split
