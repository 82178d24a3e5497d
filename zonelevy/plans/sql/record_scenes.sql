-- One scene per record and layer.
SELECT scene, 'parcel' AS kind, object_id AS id, xmin, xmax, ymin, ymax FROM nearby_zones
UNION
SELECT scene, 'zone', zone_id, xmin, xmax, ymin, ymax FROM nearby_zones
