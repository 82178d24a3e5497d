-- Each junction at its lowest position.
SELECT DISTINCT ON (point_id) *
FROM (SELECT unnest([from_node, to_node]) AS point_id, unnest([x1, x2]) AS x, unnest([y1, y2]) AS y FROM drawn_streets)
ORDER BY point_id, x, y
