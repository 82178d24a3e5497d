-- Cuts each scene, a set of shapes seen through a window, into vertical slabs in which no edges cross. A chord is
-- a stretch of a slab's midline inside one shape, so any area is a width times a length.
WITH edges AS (
    SELECT * FROM scenes JOIN shape_edges USING (kind, id) WHERE west < east AND west < xmax AND east > xmin
),
visible AS (SELECT * FROM edges WHERE south <= ymax AND north >= ymin),
crossings AS (
    SELECT a.scene, (a.x2 - a.x1) * (b.y2 - b.y1) - (a.y2 - a.y1) * (b.x2 - b.x1) AS turn,
           a.x1 + (a.x2 - a.x1) * ((b.x1 - a.x1) * (b.y2 - b.y1) - (b.y1 - a.y1) * (b.x2 - b.x1)) / turn AS x
    FROM visible a JOIN visible b USING (scene)
    WHERE a.west < b.east AND b.west < a.east AND a.south <= b.north AND b.south <= a.north AND turn > 0
      AND x > greatest(a.west, b.west, a.xmin) AND x < least(a.east, b.east, a.xmax)
),
cuts AS (
    SELECT scene, x FROM crossings
    UNION SELECT scene, unnest([greatest(west, xmin), least(east, xmax)]) FROM edges
),
slabs AS (SELECT scene, x, lead(x) OVER (PARTITION BY scene ORDER BY x) - x AS width FROM cuts),
hits AS (
    SELECT scene, x, width, kind, id, y1 - ymin + (x - x1 + width / 2) * (y2 - y1) / (x2 - x1) AS low
    FROM slabs JOIN edges USING (scene) WHERE west <= x AND x < east AND width > 0
)
SELECT *, lead(low) OVER upwards AS high FROM hits
WINDOW upwards AS (PARTITION BY scene, x, kind, id ORDER BY low)
QUALIFY row_number() OVER upwards % 2 = 1
