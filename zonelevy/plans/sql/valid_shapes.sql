-- The valid shapes with their area, perimeter and bounding box, from testing every pair of edges.
WITH RECURSIVE meetings AS (
    SELECT a.kind, a.id, a.polygon, a.ring, b.polygon AS other_polygon, b.ring AS other_ring,
           abs(a.i - b.i) IN (1, a.n - 1) AS consecutive,
           sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1)) AS b1,
           sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) AS b2,
           sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1)) AS a1,
           sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) AS a2,
           b1 * b2 < 0 AND a1 * a2 < 0 OR b1 = 0 AND b2 = 0 AND (
               least(a.east, b.east) > greatest(a.west, b.west) OR least(a.north, b.north) > greatest(a.south, b.south)
           ) AS clash,
           CASE WHEN a1 = 0 AND a.x1 BETWEEN b.west AND b.east AND a.y1 BETWEEN b.south AND b.north THEN [a.x1, a.y1]
                WHEN b1 = 0 AND b.x1 BETWEEN a.west AND a.east AND b.y1 BETWEEN a.south AND a.north THEN [b.x1, b.y1]
           END AS spot
    FROM shape_edges a JOIN shape_edges b USING (kind, id)
    WHERE (a.polygon, a.ring, a.i) <> (b.polygon, b.ring, b.i)
      AND a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north
      AND b1 * b2 <= 0 AND a1 * a2 <= 0
),
touches AS (
    SELECT DISTINCT kind, id, polygon, ring, other_ring, spot FROM meetings
    WHERE polygon = other_polygon AND ring <> other_ring AND spot IS NOT NULL
),
chains AS (
    SELECT kind, id, polygon, ring AS first_ring, other_ring AS ring, [spot] AS spots FROM touches
    UNION ALL
    SELECT kind, id, polygon, first_ring, other_ring, list_append(spots, spot)
    FROM chains JOIN touches USING (kind, id, polygon, ring) WHERE NOT list_contains(spots, spot)
),
rays AS (
    SELECT a.kind, a.id, a.polygon, a.ring, a.i, b.polygon AS other_polygon, b.ring AS other_ring,
           a.x1 + (a.x2 - a.x1) / pi() AS x, a.y1 + (a.y2 - a.y1) / pi() AS y,
           (b.x1 <= x) <> (b.x2 <= x) AND y < b.y1 + (x - b.x1) * (b.y2 - b.y1) / (b.x2 - b.x1) AS hit
    FROM shape_edges a JOIN shape_edges b USING (kind, id) WHERE (a.polygon, a.ring) <> (b.polygon, b.ring)
),
nesting AS (
    SELECT kind, id, polygon, ring, other_polygon, other_ring, bool_and(inside) AS wholly, bool_or(inside) AS partly
    FROM (SELECT * EXCLUDE (x, y, hit), count(*) FILTER (hit) % 2 = 1 AS inside FROM rays GROUP BY ALL)
    GROUP BY ALL
),
invalid AS (
    SELECT kind, id FROM meetings WHERE clash OR polygon = other_polygon AND ring = other_ring AND NOT consecutive
    UNION SELECT kind, id FROM chains WHERE ring = first_ring
    UNION SELECT kind, id FROM nesting WHERE wholly <> partly OR polygon = other_polygon AND wholly <> (other_ring = 1)
    UNION SELECT kind, id FROM nesting WHERE polygon <> other_polygon
          GROUP BY kind, id, polygon, ring, other_polygon HAVING count(*) FILTER (wholly) % 2 = 1
),
rings AS (
    SELECT kind, id, if(ring = 1, 1, -1) * abs(sum((x2 - x1) * (y1 + y2))) / 2 AS area,
           sum(sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)) AS perimeter,
           min(west) AS xmin, max(east) AS xmax, min(south) AS ymin, max(north) AS ymax
    FROM shape_edges ANTI JOIN invalid USING (kind, id) GROUP BY kind, id, polygon, ring
)
SELECT kind, id, sum(area) AS area, sum(perimeter) AS perimeter,
       min(xmin) AS xmin, max(xmax) AS xmax, min(ymin) AS ymin, max(ymax) AS ymax
FROM rings GROUP BY kind, id
