SELECT object_id, pid, is_valid, coalesce(len(geom), 0)::INT AS n_polygons, n_points, area, perimeter
FROM measured_parcels
