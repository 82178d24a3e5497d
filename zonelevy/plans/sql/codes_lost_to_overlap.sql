WITH coded AS (FROM covered_chords JOIN nearby_zones USING (scene, zone_id)),
contested AS (
    SELECT scene, x, k.width, k.layer, k.pid, l.code AS lost_code, k.code AS kept_code,
           greatest(k.low, l.low) AS low, least(k.high, l.high) AS high
    FROM (FROM coded SEMI JOIN dominant_zone USING (layer, pid, code)) k JOIN coded l USING (scene, x)
    WHERE l.code <> k.code AND trim(l.code, ' ') <> '' AND k.low < l.high AND l.low < k.high
)
SELECT layer, pid, lost_code, kept_code, sum(width * greatest(high - greatest(low, reached), 0)) AS shared_area
FROM (SELECT *, max(high) OVER below AS reached FROM contested
      WINDOW below AS (PARTITION BY scene, x, lost_code ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY ALL HAVING shared_area >= 0.01
