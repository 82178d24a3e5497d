-- Each valid record with the valid zones in force whose bounding boxes meet its own.
SELECT dense_rank() OVER (ORDER BY p.object_id, z.layer) AS scene, p.object_id, p.pid, z.layer, z.zone_id, z.code,
       p.xmin, p.xmax, p.ymin, p.ymax
FROM measured_parcels p JOIN zones_in_force z
    ON p.xmin <= z.xmax AND z.xmin <= p.xmax AND p.ymin <= z.ymax AND z.ymin <= p.ymax
WHERE z.layer NOT IN ('downtown', 'business_park')
