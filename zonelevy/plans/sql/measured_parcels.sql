-- Every polygon record, with the measures of those that are valid.
SELECT p.*, v.id IS NOT NULL AS is_valid, v.* EXCLUDE (kind, id), coalesce(len(flatten(flatten(geom))), 0) AS n_points
FROM parcels p LEFT JOIN valid_shapes v ON v.kind = 'parcel' AND v.id = p.object_id
