-- Cuts each invalid shape into trapezoids between all its corners and crossings, and tests each against every ring.
WITH broken AS (SELECT * FROM shapes ANTI JOIN valid_shapes USING (kind, id)),
polygons AS (SELECT kind, id, generate_subscripts(geom, 1) AS polygon, unnest(geom) AS rings FROM broken),
rings AS (SELECT kind, id, polygon, generate_subscripts(rings, 1) AS ring, unnest(rings) AS points FROM polygons),
points AS (SELECT kind, id, polygon, ring, generate_subscripts(points, 1) AS i, unnest(points) AS p FROM rings),
steps AS (
    SELECT *, coalesce(lead(p) OVER around, first_value(p) OVER around) AS q FROM points
    WHERE isfinite(p.x) AND isfinite(p.y) WINDOW around AS (PARTITION BY kind, id, polygon, ring ORDER BY i)
),
edges AS (
    SELECT kind, id, polygon, ring, p.x AS x1, p.y AS y1, (q.y - p.y) / (q.x - p.x) AS slope,
           least(p.x, q.x) AS west, greatest(p.x, q.x) AS east
    FROM steps WHERE p.x <> q.x
),
crossings AS (
    SELECT kind, id, a.x1 + (b.y1 + b.slope * (a.x1 - b.x1) - a.y1) / (a.slope - b.slope) AS x
    FROM edges a JOIN edges b USING (kind, id)
    WHERE a.slope < b.slope AND x > greatest(a.west, b.west) AND x < least(a.east, b.east)
),
cuts AS (SELECT * FROM crossings UNION SELECT kind, id, unnest([west, east]) FROM edges),
slabs AS (SELECT *, lead(x) OVER (PARTITION BY kind, id ORDER BY x) - x AS width FROM cuts),
hits AS (
    SELECT kind, id, x, width, polygon, ring, y1 + slope * (x - x1 + width / 2) AS y
    FROM slabs JOIN edges USING (kind, id) WHERE west <= x AND x < east
),
trapezoids AS (
    SELECT kind, id, x, y AS low, width * (lead(y) OVER (PARTITION BY kind, id, x ORDER BY y) - y) AS area
    FROM hits QUALIFY area > 0
),
in_rings AS (
    SELECT kind, id, x, low, area, polygon, ring FROM trapezoids JOIN hits USING (kind, id, x)
    WHERE y > low GROUP BY ALL HAVING count(*) % 2 = 1
),
ground AS (
    SELECT DISTINCT kind, id, x, low, area FROM in_rings GROUP BY kind, id, x, low, area, polygon HAVING max(ring) = 1
),
repaired AS (SELECT kind, id, sum(area) AS total FROM ground GROUP BY ALL HAVING total >= 0.01)
SELECT kind || 's' AS source, id AS shape_id, if(total IS NULL, 'UNREPAIRABLE', 'REPAIRED') AS outcome, total AS area
FROM broken LEFT JOIN repaired USING (kind, id)
