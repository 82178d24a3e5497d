-- One scene per pair of records whose bounding boxes overlap.
SELECT [a.object_id, b.object_id] AS scene, 'parcel' AS kind, unnest([a.object_id, b.object_id]) AS id,
       greatest(a.xmin, b.xmin) AS xmin, least(a.xmax, b.xmax) AS xmax,
       greatest(a.ymin, b.ymin) AS ymin, least(a.ymax, b.ymax) AS ymax
FROM measured_parcels a JOIN measured_parcels b
    ON a.xmin < b.xmax AND b.xmin < a.xmax AND a.ymin < b.ymax AND b.ymin < a.ymax AND a.object_id < b.object_id
