-- One scene per layer and code, holding its valid zones of both years.
WITH versions AS (
    SELECT [layer, code] AS scene, 'zone' AS kind, zone_id AS id, xmin, xmax, ymin, ymax,
           bool_or(earlier) AS in_old, bool_or(NOT earlier) AS in_new
    FROM (SELECT *, true AS earlier FROM last_years_zones UNION ALL SELECT *, false FROM zones_in_force)
    SEMI JOIN active_layers USING (layer) WHERE is_valid AND trim(code, ' ') <> '' GROUP BY ALL
)
SELECT * REPLACE (min(ymin) OVER same AS ymin, max(ymax) OVER same AS ymax)
FROM versions WINDOW same AS (PARTITION BY scene)
