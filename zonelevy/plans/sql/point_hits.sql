-- Each assessment point with the valid zones in force that hold it, rings included.
WITH seen AS (
    SELECT point_id, z.layer, z.zone_id, z.code, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side,
           side = 0 AND x BETWEEN west AND east AS on_edge,
           (y1 <= y) <> (y2 <= y) AND (side > 0) = (y2 > y1) AS crossed
    FROM account_points JOIN zones_in_force z ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
    JOIN shape_edges e ON e.kind = 'zone' AND e.id = z.zone_id
    WHERE y BETWEEN south AND north
)
SELECT point_id, layer, zone_id, code FROM seen
GROUP BY ALL HAVING bool_or(on_edge) OR count(*) FILTER (crossed) % 2 = 1
