-- The distinct parcel edits with their decoded shapes. A cursor walks each binary one header or ring at a time.
WITH RECURSIVE feed AS (SELECT DISTINCT * FROM parcel_edits),
octets AS (
    SELECT edit_id, generate_subscripts(pairs, 1) - 1 AS place, ('0x' || unnest(pairs))::BIGINT AS octet
    FROM (SELECT edit_id, regexp_extract_all(hex(wkb), '..') AS pairs FROM feed)
),
words AS MATERIALIZED (
    SELECT edit_id, place, b[1] AS octet,
           [((b[1] * 256 + b[2]) * 256 + b[3]) * 256 + b[4], ((b[4] * 256 + b[3]) * 256 + b[2]) * 256 + b[1]] AS word
    FROM (SELECT *, list(octet) OVER next_four AS b FROM octets
          WINDOW next_four AS (PARTITION BY edit_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING))
),
headers AS MATERIALIZED (
    SELECT *, (lead(word, 1) OVER onward)[octet + 1] AS kind, (lead(word, 5) OVER onward)[octet + 1] AS size
    FROM words WINDOW onward AS (PARTITION BY edit_id ORDER BY place)
),
walk AS (
    SELECT edit_id, if(kind = 6, 9, 0)::BIGINT AS place, if(kind = 6, size, 1) AS polygons_left,
           0::BIGINT AS rings_left, octet AS byte_order, NULL::BIGINT AS n_points, false AS begun
    FROM headers WHERE place = 0
    UNION ALL
    SELECT edit_id, place + if(rings_left > 0, 4 + 16 * word[byte_order + 1], 9),
           polygons_left - if(rings_left > 0, 0, 1), if(rings_left > 0, rings_left - 1, size),
           if(rings_left > 0, byte_order, octet), if(rings_left > 0, word[byte_order + 1], NULL), true
    FROM walk JOIN headers USING (edit_id, place) WHERE rings_left > 0 OR polygons_left > 0 AND kind = 3
),
complete AS (
    SELECT edit_id FROM walk JOIN feed USING (edit_id)
    WHERE polygons_left = 0 AND rings_left = 0 AND place = octet_length(wkb)
),
slots AS (
    SELECT edit_id, place, byte_order, unnest(range(place - 16 * n_points, place, 8)) AS slot
    FROM walk SEMI JOIN complete USING (edit_id)
),
numbers AS (
    SELECT s.*, high.word[byte_order + 1] AS top, (top >> 20) & 2047 AS exponent,
           if(top >> 31 = 1, -1, 1) * pow(2, exponent - 1075)
               * ((((top & 1048575) + 1048576) << 32) + low.word[byte_order + 1]) AS number
    FROM slots s
    JOIN words high ON high.edit_id = s.edit_id AND high.place = slot + 4 * byte_order
    JOIN words low ON low.edit_id = s.edit_id AND low.place = slot + 4 - 4 * byte_order
),
rings AS (
    SELECT edit_id, place, [{'x': v[i], 'y': v[i + 1]} FOR i IN range(1, len(v), 2)] AS points
    FROM (SELECT edit_id, place, list(number ORDER BY slot) AS v FROM numbers GROUP BY ALL)
),
polygons AS (
    SELECT edit_id, polygons_left, coalesce(list(coalesce(points, []) ORDER BY place) FILTER (n_points >= 0), []) AS p
    FROM walk LEFT JOIN rings USING (edit_id, place) WHERE begun GROUP BY edit_id, polygons_left
),
readable AS (
    SELECT edit_id, coalesce(list(p ORDER BY polygons_left DESC) FILTER (p IS NOT NULL), []) AS geom
    FROM complete LEFT JOIN polygons USING (edit_id) ANTI JOIN (FROM numbers WHERE exponent = 2047) USING (edit_id)
    GROUP BY edit_id
)
SELECT *, CASE WHEN wkb IS NULL THEN 'MISSING' WHEN geom IS NULL THEN 'UNREADABLE' ELSE 'OK' END AS status
FROM feed LEFT JOIN readable USING (edit_id)
