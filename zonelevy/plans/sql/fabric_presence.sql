SELECT aan, l.pid, rel_name, lookup_pid, found AS in_fabric, if(geom IS NULL, NULL, is_valid) AS is_valid, area
FROM looked_up_links l LEFT JOIN measured_parcels USING (object_id)
