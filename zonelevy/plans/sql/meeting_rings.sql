-- The records and zones in force whose rings share a point.
SELECT DISTINCT object_id, zone_id
FROM (FROM nearby_zones n JOIN shape_edges e ON e.kind = 'zone' AND e.id = n.zone_id
      WHERE west <= xmax AND xmin <= east AND south <= ymax AND ymin <= north) b
JOIN shape_edges a ON a.kind = 'parcel' AND a.id = b.object_id
WHERE a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
  AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
    * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
  AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
    * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
