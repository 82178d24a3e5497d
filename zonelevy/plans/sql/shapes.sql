-- All stored shapes under one key.
SELECT 'parcel' AS kind, object_id AS id, geom FROM parcels
UNION ALL
SELECT 'zone', zone_id, geom FROM zones
