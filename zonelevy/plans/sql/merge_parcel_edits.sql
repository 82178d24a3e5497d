-- replace parcels by live_parcels
SELECT object_id, pid, edited_on, n_points, area FROM measured_parcels
