WITH spots AS (SELECT point_id, trim(aan, ' ') AS aan, x, y FROM account_points WHERE isfinite(x) AND isfinite(y)),
records AS (SELECT object_id, pid, v.* FROM parcels JOIN valid_shapes v ON kind = 'parcel' AND id = object_id),
links AS (SELECT pid, trim(aan, ' ') AS aan FROM accounts WHERE trim(aan, ' ') <> ''),
own AS (
    FROM links
    UNION SELECT r.pid, aan FROM relations r JOIN links ON links.pid = related_pid WHERE rel_name = 'CONDO COMMON PARCEL'
),
seen AS (
    SELECT point_id, aan, object_id, pid, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side,
           side = 0 AND x BETWEEN west AND east AS on_edge,
           (y1 <= y) <> (y2 <= y) AND (side > 0) = (y2 > y1) AS crossed
    FROM spots JOIN records ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax JOIN shape_edges USING (kind, id)
    WHERE y BETWEEN south AND north
),
holding AS (
    SELECT point_id, aan, object_id, pid FROM seen
    GROUP BY ALL HAVING bool_or(on_edge) OR count(*) FILTER (crossed) % 2 = 1
),
holders AS (
    SELECT point_id, object_id, pid, own.aan IS NOT NULL AS is_own FROM holding LEFT JOIN own USING (pid, aan)
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY is_own DESC, object_id) = 1
),
feet AS (
    SELECT point_id, x - x1 AS dx, y - y1 AS dy, x2 - x1 AS ex, y2 - y1 AS ey,
           least(greatest((dx * ex + dy * ey) / (ex ^ 2 + ey ^ 2), 0), 1) AS share
    FROM spots JOIN own USING (aan) JOIN records USING (pid) JOIN shape_edges USING (kind, id)
),
gaps AS (SELECT point_id, dx - share * ex AS gx, dy - share * ey AS gy, greatest(abs(gx), abs(gy), 1) AS unit FROM feet),
nearest AS (SELECT point_id, min(unit * sqrt((gx / unit) ^ 2 + (gy / unit) ^ 2)) AS away FROM gaps GROUP BY ALL)
SELECT point_id, aan,
       CASE WHEN (isfinite(x) AND isfinite(y)) IS NOT TRUE THEN 'NO_POSITION' WHEN is_own THEN 'ON_OWN'
            WHEN NOT is_own THEN 'ON_OTHER' ELSE 'OFF_FABRIC' END AS status,
       object_id, pid, if(is_own OR away < 0.001, 0, away) AS distance
FROM account_points LEFT JOIN holders USING (point_id) LEFT JOIN nearest USING (point_id)
