-- One scene per pair of zones.
SELECT scene, 'zone' AS kind, unnest(scene) AS id, xmin, xmax, ymin, ymax FROM zone_pairs
