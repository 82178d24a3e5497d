-- The edges, without repeated points, of the shapes whose rings are all finite, closed and long enough.
WITH polygons AS (SELECT kind, id, generate_subscripts(geom, 1) AS polygon, unnest(geom) AS rings FROM shapes),
rings AS (SELECT kind, id, polygon, generate_subscripts(rings, 1) AS ring, unnest(rings) AS points FROM polygons),
points AS (SELECT kind, id, polygon, ring, generate_subscripts(points, 1) AS i, unnest(points) AS p FROM rings),
steps AS (SELECT *, lead(p) OVER (PARTITION BY kind, id, polygon, ring ORDER BY i) AS q FROM points),
broken AS (
    SELECT kind, id FROM polygons WHERE coalesce(len(rings), 0) = 0
    UNION SELECT kind, id FROM rings WHERE coalesce(len(points), 0) < 4 OR points[1] <> points[-1]
    UNION SELECT kind, id FROM points WHERE (isfinite(p.x) AND isfinite(p.y)) IS NOT TRUE
    UNION SELECT kind, id FROM steps GROUP BY kind, id, polygon, ring HAVING count(*) FILTER (p <> q) < 3
)
SELECT kind, id, polygon, ring, p.x AS x1, p.y AS y1, q.x AS x2, q.y AS y2,
       least(p.x, q.x) AS west, greatest(p.x, q.x) AS east, least(p.y, q.y) AS south, greatest(p.y, q.y) AS north,
       row_number() OVER (PARTITION BY kind, id, polygon, ring ORDER BY i) AS i,
       count(*) OVER (PARTITION BY kind, id, polygon, ring) AS n
FROM steps ANTI JOIN broken USING (kind, id)
WHERE p <> q
