SELECT 'Parcel_20260706' AS snapshot_name, object_id, pid, edited_on,
       coalesce(len(flatten(flatten(geom))), 0) AS n_points
FROM parcels
