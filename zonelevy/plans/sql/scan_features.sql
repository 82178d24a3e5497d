SELECT edit_id, status, len(geom)::INT AS n_polygons, len(flatten(geom))::INT AS n_rings, len(points) AS n_points,
       list_min([p.x FOR p IN points]) AS xmin, list_min([p.y FOR p IN points]) AS ymin,
       list_max([p.x FOR p IN points]) AS xmax, list_max([p.y FOR p IN points]) AS ymax
FROM (SELECT *, flatten(flatten(geom)) AS points FROM decoded_edits WHERE op <> 'delete')
