SELECT pid, n_records, sum(area) AS total_area, min(area) AS min_area, max(area) AS max_area,
       min(object_id) AS first_object_id, max(object_id) AS last_object_id,
       if(max(area) - min(area) < 1, 'SAME_SIZE', 'DIFFERENT_SIZE') AS duplicate_type, aans
FROM named_pids JOIN measured_parcels USING (pid) WHERE n_records > 1 GROUP BY pid, n_records, aans
