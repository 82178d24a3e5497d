-- The pairs of zones of one active layer whose bounding boxes overlap.
SELECT [a.zone_id, b.zone_id] AS scene, a.layer, a.code AS code_a, b.code AS code_b,
       greatest(a.xmin, b.xmin) AS xmin, least(a.xmax, b.xmax) AS xmax,
       greatest(a.ymin, b.ymin) AS ymin, least(a.ymax, b.ymax) AS ymax
FROM zones_in_force a JOIN zones_in_force b USING (layer) SEMI JOIN active_layers USING (layer)
WHERE a.zone_id < b.zone_id AND a.xmin < b.xmax AND b.xmin < a.xmax AND a.ymin < b.ymax AND b.ymin < a.ymax
