SELECT object_id, pid, if(geom IS NULL, NULL, is_valid) AS is_valid, len(geom)::INT AS n_polygons, area, perimeter
FROM named_pids JOIN measured_parcels USING (pid) WHERE n_records > 1
