-- replace scenes by record_pair_scenes
SELECT a.object_id AS object_a, b.object_id AS object_b, a.pid AS pid_a, b.pid AS pid_b, o.area AS overlap_area,
       if(a.area + b.area - 2 * o.area < 1, 'SAME_GROUND', 'OVERLAP') AS kind
FROM scene_overlaps o
JOIN measured_parcels a ON a.object_id = scene[1]
JOIN measured_parcels b ON b.object_id = scene[2]
WHERE o.area > 1
